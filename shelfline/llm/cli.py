"""Command-line interface for the corpus operators. Each command reads a Parquet table and writes a new directory.

The ``drop-`` commands and ``replace-personal-data`` preserve all columns, so they can be chained.
"""

import argparse
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from shelfline.llm import (
    bpe,
    decontamination,
    language,
    lines,
    model_files,
    pii,
    search,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from shelfline.llm.queries import SURROGATE_SECRET_CONFIG_KEY
from shelfline.llm.vocabulary import load_vocabulary
from shelfline.session import build_session

Options = argparse.Namespace
# A command returns the DataFrame to write, or None if it writes to ``--output`` itself.
Command = Callable[[DataFrame, Options], DataFrame | None]

_COMMANDS: dict[Command, dict[str, dict[str, Any]]] = {}


def _command(**options: dict[str, Any]) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


def _path_option(help_text: str) -> dict[str, Any]:
    return {"required": True, "help": help_text}


def _number(default: float, help_text: str) -> dict[str, Any]:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: {default})",
    }


_TOKENIZER_OPTION = _path_option("a tokenizer.json on this machine")
_TOXICITY_MODEL_OPTION = _path_option("the output of train-toxicity")


@_command()
def train_languages(docs: DataFrame, options: Options) -> None:
    """Fit a language model to the documents that have a lang."""
    model_files.save_language_model(
        docs.sparkSession, language.train_language_model(docs), options.output
    )


@_command(
    model=_path_option("the output of train-languages"),
    segments={
        "action": "store_true",
        "help": "also give the byte ranges of each language",
    },
)
def identify_languages(docs: DataFrame, options: Options) -> DataFrame:
    """Give each document's language and the probabilities of all."""
    model = model_files.load_language_model(docs.sparkSession, options.model)
    return language.identify_languages(docs, model, options.segments)


@_command(
    labels={
        "help": "a table of doc_id and toxic, which is 0 or 1 (default: learn from the input's spans)"
    }
)
def train_toxicity(docs: DataFrame, options: Options) -> None:
    """Fit a toxicity model to labelled documents, or to texts with marked spans."""
    if options.labels:
        model = toxicity.train_toxicity_model(
            docs, docs.sparkSession.read.parquet(options.labels)
        )
    else:
        model = toxicity.train_on_spans(docs)
    model_files.save_toxicity_model(docs.sparkSession, model, options.output)


@_command(model=_TOXICITY_MODEL_OPTION)
def score_toxicity(docs: DataFrame, options: Options) -> DataFrame:
    """Give each document's toxicity score and offending spans."""
    return toxicity.score_toxicity(
        docs, model_files.load_toxicity_model(docs.sparkSession, options.model)
    )


@_command(
    model=_TOXICITY_MODEL_OPTION,
    threshold=_number(toxicity.THRESHOLD, "the least score that is dropped"),
)
def drop_toxic(docs: DataFrame, options: Options) -> DataFrame:
    """Drop the toxic documents."""
    model = model_files.load_toxicity_model(docs.sparkSession, options.model)
    return toxicity.drop_toxic_documents(docs, model, options.threshold)


@_command()
def replace_personal_data(docs: DataFrame, options: Options) -> DataFrame:
    """Replace personal data by surrogates, keyed by the setting spark.shelfline.surrogates.secret."""
    secret_key = docs.sparkSession.conf.get(SURROGATE_SECRET_CONFIG_KEY, None)
    if not secret_key:
        raise SystemExit(f"set {SURROGATE_SECRET_CONFIG_KEY} to a secret key")
    return pii.pseudonymize_documents(docs, secret_key.encode())


@_command(
    min_run=_number(lines.MIN_RUN, "the fewest lines of a run"),
    min_words=_number(lines.MIN_WORDS, "the fewest words of a run with fewer lines"),
)
def drop_repeated_lines(docs: DataFrame, options: Options) -> DataFrame:
    """Cut out the runs of lines that occurred before."""
    return lines.remove_repeated_lines(docs, options.min_run, options.min_words)


@_command(min_length=_number(substrings.MIN_LENGTH, "the fewest bytes of a string"))
def drop_repeated_strings(docs: DataFrame, options: Options) -> DataFrame:
    """Cut out the strings that occurred before."""
    return substrings.deduplicate_substrings(docs, options.min_length)


@_command(
    shingle_words=_number(3, "the words of a shingle"),
    max_distance=_number(2, "the most differing bits"),
)
def drop_near_duplicates(docs: DataFrame, options: Options) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(
        docs, options.shingle_words, options.max_distance
    )


@_command(
    benchmark=_path_option("a table of test items with an item_id"),
    fields={
        "nargs": "+",
        "default": ["text"],
        "help": "its text columns, such as question answer (default: text)",
    },
)
def drop_contaminated(docs: DataFrame, options: Options) -> DataFrame:
    """Drop the documents that hold too much of a benchmark."""
    benchmark_df = docs.sparkSession.read.parquet(options.benchmark)
    return decontamination.without_contaminated(
        docs, benchmark_df, decontamination.Rule(options.fields)
    )


@_command(tokenizer=_TOKENIZER_OPTION)
def encode(docs: DataFrame, options: Options) -> DataFrame:
    """Turn texts into packed token ids."""
    return bpe.encode(docs, load_vocabulary(options.tokenizer))


@_command(tokenizer=_TOKENIZER_OPTION)
def decode(encoded: DataFrame, options: Options) -> DataFrame:
    """Turn the output of encode into texts."""
    return bpe.decode(encoded, load_vocabulary(options.tokenizer))


@_command(
    queries=_path_option("a table of vec_id and embedding, like the input"),
    top=_number(20, "the matches per query"),
)
def find_nearest(embeddings: DataFrame, options: Options) -> DataFrame:
    """Find the embeddings with the highest inner product for each query, one with the query's id included."""
    queries = search.quantize(embeddings.sparkSession.read.parquet(options.queries))
    return search.search_top_k(
        search.build_index(search.quantize(embeddings)),
        queries,
        options.top,
        skips_own=False,
    )


@_command(shards=_number(24, "the number of shards"))
def shard(docs: DataFrame, options: Options) -> None:
    """Write the rows into a subfolder per shard, which their doc_id decides."""
    sharding.write_shards(
        docs, sharding.build_uniform_tree(options.shards), options.output
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each registered command's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="shelfline.llm",
        description="Steps that prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    common_options = {
        "input": _path_option("the Parquet table to read"),
        "output": _path_option("the folder to write, which must be new"),
    }
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option, kwargs in (common_options | options).items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Fails instead of overwriting if the output already exists."""
    options = build_parser().parse_args(argv)
    spark = build_session(f"shelfline {options.command.__name__}")
    result_df = options.command(spark.read.parquet(options.input), options)
    if result_df is not None:
        result_df.write.parquet(options.output)
