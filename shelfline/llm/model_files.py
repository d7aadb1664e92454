"""Save and load the language and toxicity classifiers, so a trained model can be reused on later crawls.

A model consists of a few named, fixed-size arrays. Spark writes them as a single Parquet row, so models
can be stored on any file system the corpus can. Pickle is not used, so loading a model cannot execute code.
"""

from io import BytesIO

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from shelfline.llm import crf, gru
from shelfline.llm.language import LanguageModel
from shelfline.llm.toxicity import ToxicityModel


def _save(spark: SparkSession, path: str, kind: str, **arrays: ArrayLike) -> None:
    buffer = BytesIO()
    np.savez_compressed(buffer, **arrays)
    spark.createDataFrame(
        [(kind, buffer.getvalue())], "kind string, arrays binary"
    ).repartition(1).write.parquet(path)


def _load(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    row = spark.read.parquet(path).first()
    if row is None or row.asDict().get("kind") != kind:
        raise ValueError(f"{path} holds no {kind} model")
    return dict(np.load(BytesIO(row.arrays), allow_pickle=False))


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a language model to the directory ``path``, which must not already exist."""
    _save(spark, path, "language", languages=model.languages, **model.weights._asdict())


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``."""
    arrays = _load(spark, path, "language")
    languages = arrays.pop("languages").tolist()
    return LanguageModel(languages, gru.Weights(**arrays))


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a toxicity model to the directory ``path``, which must not already exist."""
    _save(spark, path, "toxicity", calibration=model.calibration, **vars(model.tagger))


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model saved by ``save_toxicity_model``."""
    arrays = _load(spark, path, "toxicity")
    tagger = crf.Tagger(
        arrays["weights"], arrays["bias"].item(), arrays["coupling"].item()
    )
    return ToxicityModel(tagger, arrays["calibration"])
