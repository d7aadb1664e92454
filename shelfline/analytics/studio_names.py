"""Entity resolution of developer and publisher names from both feeds into a single studio dimension.

Two spellings resolve to the same studio if they share a match key, which ignores case, accents,
punctuation, legal suffixes and repeated letters. Text alone cannot distinguish other single-letter typos from
different studios with similar names, so those are merged only when both names are credited on the same app.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.feeds.catalog import with_appid
from shelfline.feeds.listings import extract_credited_names
from shelfline.functions.text import is_gap, strip_white_space
from shelfline.operators.graph import connected_components
from shelfline.operators.joins import lookup_join, force_shuffle_join
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import Tables, read_tables

# Legal suffixes of company names.
_LEGAL_FORM = r"(?:ab|bv|co|corp|gmbh|inc|limited|llc|ltd|oy|plc|pty|srl)"
# Minimum word length at which a single-letter difference is more likely a typo than a different name.
_MIN_WORD_LETTERS = 6


def _strip_accents(text: Column) -> Column:
    """Remove composed and decomposed diacritics from lowercase Latin, Greek and Cyrillic letters."""
    decomposed = {
        chr(code): unicodedata.normalize("NFD", chr(code))
        for code in range(0xC0, 0x2000)
    }
    base_letters = {
        letter: parts[0]
        for letter, parts in decomposed.items()
        if len(parts) > 1 and letter.islower()
    }
    return F.regexp_replace(
        F.translate(text, "".join(base_letters), "".join(base_letters.values())),
        r"[\u0300-\u036f]",
        "",
    )


def match_key(name: Column) -> Column:
    """Normalize a name into a key that ignores case, accents, punctuation, legal suffixes and repeated letters."""
    lowercased = F.lower(name)
    cleaned = F.regexp_replace(_strip_accents(lowercased), r"['’.]", "")
    words = F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{M}\p{N}]+", " "))
    base_name = F.regexp_replace(words, rf"(?: {_LEGAL_FORM}\b)++\z", "")
    key = F.regexp_replace(
        base_name, r"([a-z])\1++(?<=[a-z]{2})(?<!\b[ivx]{2,4})", "$1"
    )
    return F.when(words != "", key).otherwise(lowercased)


def extract_studio_mentions(stats: DataFrame, details: DataFrame) -> DataFrame:
    """Return the distinct ``appid``, ``spelling`` and ``feed`` of studio credits across all snapshots."""
    # Studios in the stats feed are comma-separated, but a comma before a legal suffix is part of the name.
    separator = rf"(?i),(?!\s*{_LEGAL_FORM}\.?\s*(?:,|\z))"
    names = F.split(F.concat_ws(",", "developer", "publisher"), separator)
    stats_credits = stats.select("appid", "developer", "publisher").distinct()
    stats_mentions = stats_credits.select(
        "appid", F.explode(names).alias("name"), F.lit("stats").alias("feed")
    )
    details_credits = extract_credited_names(
        with_appid(details).select("appid", "developers", "publishers").distinct()
    )
    details_mentions = details_credits.select(
        "appid", F.explode_outer("names").alias("name"), F.lit("details")
    )
    mentions = stats_mentions.union(details_mentions).select(
        "appid", strip_white_space("name").alias("spelling"), "feed"
    )
    return mentions.filter(~is_gap("spelling")).distinct()


def _hash_deletion_variants(keys: DataFrame) -> DataFrame:
    """Return ``variant`` hashes of each key and its single-letter deletions, keyed by ``key_hash``.

    A string's hash is the XOR of its (character, position) hashes. A deletion shifts later characters
    left by one, so cumulative prefix and suffix hashes yield all variants in linear time.
    """

    def split_with_typo_flags(word: Column) -> Column:
        chars = F.regexp_extract_all(word, F.lit("(?s)."), 0)
        allows_typo = word.rlike(rf"\A\p{{L}}{{{_MIN_WORD_LETTERS},}}+\z")
        return F.arrays_zip(chars, F.array_repeat(allows_typo, F.array_size(chars)))

    key_chars = F.flatten(
        F.transform(
            F.regexp_extract_all("key", F.lit("[^ ]++| "), 0), split_with_typo_flags
        )
    )
    hashed_keys = keys.withColumn("key_hash", F.xxhash64("key"))
    positions = hashed_keys.select(
        "key_hash", F.posexplode(key_chars).alias("place", "letter")
    )
    char_hash, shifted_hash = (
        F.xxhash64(F.col("letter")["0"], F.col("place") - shift) for shift in (0, 1)
    )
    prefix_hash = F.bit_xor(char_hash).over(
        Window.partitionBy("key_hash").orderBy("place")
    )
    suffix_hash = F.bit_xor(shifted_hash).over(
        Window.partitionBy("key_hash").orderBy(F.desc("place"))
    )
    deletion_hash = (
        prefix_hash.bitwiseXOR(char_hash)
        .bitwiseXOR(suffix_hash)
        .bitwiseXOR(shifted_hash)
    )
    deletions = (
        positions.withColumn("variant", deletion_hash)
        .filter(F.col("letter")["1"])
        .select("key_hash", "variant")
    )
    variants = deletions.union(positions.groupBy("key_hash").agg(F.bit_xor(char_hash)))
    return variants.distinct()


def _group_typo_variants(mentions: DataFrame) -> DataFrame:
    """Group keys that are credited on the same app and match after deleting at most one letter from each."""
    variants = _hash_deletion_variants(mentions.select("key").distinct())
    duplicate_hashes = variants.groupBy("variant").count().filter("count > 1")
    shared_variants = materialize(
        lookup_join(
            variants, force_shuffle_join(duplicate_hashes), ["variant"], "left_semi"
        )
    )
    candidates = mentions.filter(F.isnotnull("appid")).join(
        shared_variants, F.xxhash64("key") == F.col("key_hash")
    )
    return candidates.select(
        F.struct("appid", "variant").alias("team"), F.col("key").alias("node")
    ).distinct()


def resolve_studios(stats: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per spelling, with its studio ID and canonical name.

    ``studio_name`` is the spelling credited on the most apps. ``studio_id`` is a hash of the studio's
    smallest match key, so it is stable across runs unless a typo introduces a smaller key. ``app_count`` is the
    number of apps using the spelling, and ``found_in`` identifies the feeds it appears in.
    """
    mentions = materialize(
        extract_studio_mentions(stats, details).withColumn(
            "key", match_key(F.col("spelling"))
        )
    )
    spellings = mentions.groupBy("spelling", "key").agg(
        F.count_distinct("appid").alias("app_count"),
        F.when(F.min("feed") == F.max("feed"), F.min("feed"))
        .otherwise("both")
        .alias("found_in"),
    )
    typo_clusters = connected_components(
        materialize(_group_typo_variants(mentions))
    ).withColumnRenamed("node", "key")
    joined = lookup_join(spellings, typo_clusters, ["key"], "left")
    clustered = materialize(
        joined.withColumn("component", F.coalesce("component", "key"))
    )

    spelling = F.col("spelling")
    is_uniform_case = spelling.isin(F.lower(spelling), F.upper(spelling))
    sort_key = F.struct(
        -F.col("app_count"), is_uniform_case, F.length(spelling), spelling
    )
    studios = clustered.groupBy("component").agg(
        F.min_by(spelling, sort_key).alias("studio_name"),
        F.count("*").alias("spelling_count"),
    )
    return lookup_join(clustered, studios, ["component"]).select(
        spelling,
        F.xxhash64("component").alias("studio_id"),
        "studio_name",
        "spelling_count",
        "app_count",
        "found_in",
    )


def studio_name_resolution(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Merge the variant spellings of developers and publishers across both feeds into one dimension."""
    return resolve_studios(*read_tables(spark, data_dir, "app_stats", "app_details"))
