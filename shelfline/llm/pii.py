"""Replacing personal data by surrogates, with built-in functions only.

Mentions are reduced to the distinct entities of the whole corpus, each of which gets one surrogate. So
whatever referred to the same person, number or address still does, in every document, and whatever
differed still differs. An entity that is mentioned everywhere is aggregated before it is shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import let
from shelfline.llm import entities, surrogates
from shelfline.llm.corpus import DOC_KEY, select_with_doc_key, row_struct
from shelfline.operators.joins import lookup_join, force_shuffle_join
from shelfline.sources.scratch import materialize, release

_MAX_ATTEMPTS = 60


def find_mentions(docs: DataFrame) -> DataFrame:
    """A row per ``mention``: its document's key, a ``position`` that orders it, its ``kind`` and ``identity``."""
    mention = F.col("mention")
    mentions = select_with_doc_key(docs, "text").select(
        *DOC_KEY, F.inline(entities.extract_mentions(F.col("text")))
    )
    typed = mentions.withColumn("kind", entities.classify_mention(mention))
    return typed.withColumn(
        "identity", entities.canonicalize_mention(mention, F.col("kind"))
    )


def _assign_surrogates(mentions: DataFrame, key: bytes) -> list[DataFrame]:
    """Stored rounds of proposals, in which each entity has exactly one ``surrogate`` that ``is_accepted``.

    A proposal is turned down if it is a real value of the corpus, was given away in an earlier round, or is
    also made for a lesser identity. Given names are exempt: they are permuted, and so cannot collide.
    """
    originals = materialize(mentions.select("kind", "identity").distinct())
    proposal = surrogates.generate_surrogate(
        key, F.col("kind"), F.col("identity"), F.col("attempt")
    ).alias("surrogate")
    nobody = F.lit(None).cast("string").alias("identity")
    is_first = (
        F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy(
                F.asc_nulls_first("identity")
            )
        )
        == 1
    )

    pending = originals
    taken = originals.filter("kind != 'given_name'").select("kind", nobody, "identity")
    rounds = []
    for attempt in range(_MAX_ATTEMPTS):
        proposed = pending.withColumn("attempt", F.lit(attempt)).select(
            "kind", "identity", proposal
        )
        judged = materialize(
            proposed.union(taken)
            .withColumn("is_accepted", is_first)
            .filter("identity is not null")
        )
        rounds.append(judged)
        pending = judged.filter("not is_accepted")
        if pending.isEmpty():
            release(originals)
            return rounds
        taken = taken.union(
            judged.filter("is_accepted").select("kind", nobody, "surrogate")
        )
    raise RuntimeError(
        f"the corpus leaves too few unused values of the kind {pending.first().kind}"
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """A text in which the ``surrogate`` of each of the ordered ``edits`` stands for a mention of ``width`` letters."""

    def assemble(stretches: Column) -> Column:
        def passage(after: Column, last: Column) -> Column:
            return F.array_join(F.slice(stretches, after + 2, last - after), "")

        def up_to(edit: Column, number: Column) -> Column:
            original = passage(
                F.coalesce(F.get(edits, number - 1).position, F.lit(-1)), edit.position
            )
            return F.concat(
                let(original, lambda old: F.left(old, F.length(old) - edit.width)),
                edit.surrogate,
            )

        rest = passage(F.element_at(edits, -1).position, F.size(stretches))
        return F.concat(F.array_join(F.transform(edits, up_to), ""), rest)

    return let(entities.split_after_candidates(text), assemble)


def _pseudonymize_rows(docs: DataFrame, key: bytes) -> DataFrame:
    """Each ``row`` of ``docs`` with surrogates in its text, and the ``edits`` that were made, if any."""
    mentions = materialize(find_mentions(docs))
    rounds = _assign_surrogates(mentions, key)
    accepted = reduce(DataFrame.union, rounds).filter("is_accepted")
    written = surrogates.match_mention_format(
        F.col("mention"), F.col("kind"), F.col("surrogate")
    ).alias("surrogate")
    edit = F.struct("position", F.length("mention").alias("width"), "kind", written)
    edited = lookup_join(mentions, accepted, ["kind", "identity"]).groupBy(*DOC_KEY)
    edited = materialize(edited.agg(F.sort_array(F.collect_set(edit)).alias("edits")))
    release(mentions, *rounds)

    text, edits = F.col("row.text"), F.col("edits")
    row = F.col("row").withField(
        "text", F.when(edits.isNull(), text).otherwise(_apply_edits(text, edits))
    )
    return (
        select_with_doc_key(docs, row_struct())
        .join(force_shuffle_join(edited), DOC_KEY, "left")
        .select(row.alias("row"), edits)
    )


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Per input row: ``doc_id``, the ``text`` with surrogates, and the kind and surrogate of its ``replacements``.

    This finds names; street, mail, IP and MAC addresses; phone, card, account and social security numbers;
    and access keys. ``surrogates.propose`` says what they become. The same corpus and ``key`` always give
    the same result. Keep the key secret, and so also query plans and event logs, which show values derived
    from it. The working tables that hold real values are removed before this returns.

    A text without mentions comes back as it is, also a null or empty one, with no replacements. Repeated
    rows get the same result, and null ids are treated like any others.
    """
    replacements = F.coalesce(
        F.transform("edits", lambda edit: edit.dropFields("position", "width")),
        F.array(),
    )
    return _pseudonymize_rows(docs.select("doc_id", "text"), key).select(
        "row.*", replacements.alias("replacements")
    )


def pseudonymize_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """All rows and columns of ``docs``, with the texts rewritten as by ``replace_personal_data``."""
    return _pseudonymize_rows(docs, key).select("row.*")
