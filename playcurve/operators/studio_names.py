"""Entity resolution for studio names.

Spellings with the same match key resolve to one studio. A key used by very few apps may also be a
typo of an established key one edit away. Short names often differ by one edit by chance, like
EA Studios and EQ Studios, so a fuzzy match also requires a long distinctive part or a shared app.
Two established studios are never merged, since a wrong merge is harder to notice than a missed one.

Spark's size estimates ignore the rows that ``explode`` adds, so it would broadcast millions of
credits or blocking keys and run out of memory. These are sort-merge joined or materialized first.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcurve.functions.text import empty_to_null
from playcurve.operators.balance import lookup_join

# Legal entity suffixes that are ignored when matching names.
LEGAL_FORMS = (
    "Inc Incorporated Ltd Limited LLC LLP Corp Corporation Co GmbH PLC Pty Pte SARL SRL SAS"
    " S.A S.L S.R.L S.R.O B.V K.K Oy AB"
).split()
# Industry stop words that do not distinguish one studio from another.
GENERIC_WORDS = (
    "studios studio games game gaming interactive entertainment software digital media productions"
    " publishing development technologies technology company group team labs works"
).split()
MIN_ESTABLISHED_APPS = 3
MIN_DISTINCTIVE_LETTERS = 8

_NUM_SEGMENTS = 16

_ACCENTED = "".join(
    letter
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if unicodedata.normalize("NFD", letter)[0].isascii()
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)
_LETTER = r"[\p{L}\p{M}\p{N}]"
_NOT_A_LETTER = r"[^\p{L}\p{M}\p{N}]"


def build_match_key(name: Column) -> Column:
    """Case-fold a name and strip its legal suffixes, Latin accents, whitespace and punctuation.

    A suffix with no separator is stripped only if it is capitalised, so ``ForgeInc`` is shortened
    and ``Zinc`` is not. A name without letters or digits is returned unchanged.
    """
    suffixes = "|".join(LEGAL_FORMS).replace(".", r"\.")
    suffix_pattern = rf"(?:{_NOT_A_LETTER}++(?i:{suffixes})(?![a-z])|(?<![A-Z])(?:{suffixes})(?![a-z]))"
    base_name = F.regexp_replace(
        name, rf"(?<={_LETTER}){suffix_pattern}{{1,3}}{_NOT_A_LETTER}*+\z", ""
    )
    normalized = F.translate(F.lower(F.upper(base_name)), _ACCENTED, _UNACCENTED)
    match_key = F.regexp_replace(
        normalized, rf"{_NOT_A_LETTER}|\p{{InCombiningDiacriticalMarks}}", ""
    )
    return F.coalesce(empty_to_null(match_key), name)


def _generate_blocking_keys(keys: DataFrame, length_deltas_sql: str) -> DataFrame:
    """Return ``digest`` and ``block`` pairs by hashing each key with one segment removed at a time.

    Segments are based on the key length minus each delta in ``length_deltas_sql``. They overlap by
    one character, so any single edit falls within a segment and both keys share that block. Digits
    must match exactly. Empty segments of short keys are skipped, since the next segment finds all
    of their candidates.
    """
    start = f"part * n DIV {_NUM_SEGMENTS}"
    stop = f"(part + 1) * n DIV {_NUM_SEGMENTS}"
    remainder_sql = f"left(key, int({start})), right(key, int(n - ({stop} + 1)))"
    return (
        keys.selectExpr("*", r"xxhash64(regexp_replace(key, r'\P{N}', '')) AS digits")
        .selectExpr(
            "*",
            f"explode(transform({length_deltas_sql}, e -> bigint(length(key)) - e)) AS n",
        )
        .selectExpr("*", f"explode(sequence(0, {_NUM_SEGMENTS - 1})) AS part")
        .filter(f"{start} < {stop}")
        .selectExpr("digest", f"xxhash64(digits, n, {start}, {remainder_sql}) AS block")
    )


def is_one_edit_apart(a: Column, b: Column) -> Column:
    """Check whether two distinct strings have a Damerau-Levenshtein distance of 1.

    Allows one insertion, deletion, substitution or adjacent transposition at the first mismatch;
    the remaining suffixes must be equal. Spark's ``levenshtein`` is avoided because it takes
    quadratic time in the string length, even with a threshold.
    """
    mismatches = F.zip_with(
        F.split(a, ""), F.split(b, ""), lambda x, y: ~x.eqNullSafe(y)
    )

    def is_single_edit_at(pos: Column) -> Column:
        suffix_matches = (
            F.substr(a, pos + x) == F.substr(b, pos + y)
            for x, y in ((0, 1), (1, 0), (1, 1))
        )
        return reduce(
            or_,
            suffix_matches,
            F.overlay(a, F.reverse(F.substring(a, pos, 2)), pos) == b,
        )

    return F.exists(
        F.array(F.array_position(mismatches, True).cast("int")), is_single_edit_at
    )


def find_typo_candidates(
    keys: DataFrame, save: Callable[[DataFrame], DataFrame], min_established_apps: int
) -> DataFrame:
    """Pair each rare key with every established key one edit away.

    Returns the rare key's ``id`` and the established key's id (``intended``), ``key`` and ``apps``.
    Only keys that share a block are compared, and the cost per name is linear in its length.
    Blocks store a short digest instead of the key; on a hash collision, both keys are compared.
    """
    keys = keys.selectExpr("id", "key", "apps", "xxhash64(key) AS digest")
    rare = keys.filter(F.col("apps") < min_established_apps)
    established = keys.filter(F.col("apps") >= min_established_apps)
    rare_blocks = _generate_blocking_keys(rare, "array(-1, 0, 1)")
    target_blocks = _generate_blocking_keys(established, "array(0)")
    rare_blocks = save(rare_blocks.join(target_blocks.hint("merge"), "block", "semi"))
    target_blocks = target_blocks.join(rare_blocks.hint("merge"), "block", "semi")
    target_blocks = save(
        target_blocks.groupBy("block").agg(F.collect_list("digest").alias("digests"))
    )
    return (
        lookup_join(rare_blocks, target_blocks, ["block"], "digest")
        .selectExpr("digest", "explode(digests) AS target")
        .distinct()
        .join(rare.selectExpr("digest", "id", "key AS typed"), "digest")
        .join(
            established.withColumnsRenamed({"digest": "target", "id": "intended"}),
            "target",
        )
        .filter(is_one_edit_apart(F.col("typed"), F.col("key")))
        .select("id", "intended", "key", "apps")
    )


def select_typo_corrections(
    candidates: DataFrame,
    apps: DataFrame,
    min_established_apps: int,
    min_distinctive_letters: int,
) -> DataFrame:
    """Map each rare key's ``id`` to the id of its eligible candidate with the most apps.

    An established key is eligible if it has at least ``min_distinctive_letters`` characters
    excluding generic words, or shares an ``appid`` with the rare key in ``apps``.
    """
    is_established = F.col("apps") >= min_established_apps
    distinctive_length = F.length(F.regexp_replace("key", "|".join(GENERIC_WORDS), ""))
    shared_app_matches = (
        candidates.join(apps.filter(~is_established).select("id", "appid"), "id")
        .join(apps.selectExpr("id AS intended", "appid"), ["intended", "appid"], "semi")
        .drop("appid")
    )
    accepted = candidates.filter(
        distinctive_length >= min_distinctive_letters
    ).unionByName(shared_app_matches)
    return accepted.groupBy("id").agg(
        F.expr("max(struct(apps, intended)).intended AS intended")
    )


def count_spellings(credits: DataFrame) -> DataFrame:
    """Count distinct ``apps`` per ``studio`` spelling and add its match ``key``."""
    app_counts = credits.groupBy("studio").agg(F.count_distinct("appid").alias("apps"))
    return app_counts.withColumn("key", build_match_key(F.col("studio")))


def resolve_names(
    credits: DataFrame,
    save: Callable[[DataFrame], DataFrame],
    min_established_apps: int = MIN_ESTABLISHED_APPS,
    min_distinctive_letters: int = MIN_DISTINCTIVE_LETTERS,
) -> DataFrame:
    """Map each ``studio`` spelling in ``credits`` to its ``canonical_name``.

    The canonical name is the spelling with the most apps for the studio's key. Ties are broken by
    preferring mixed case, then names with spaces, then shorter names. ``matched_by`` is ``itself``,
    ``key`` or ``typo``. A key with fewer than ``min_established_apps`` apps may be a typo.
    """
    canonical_name_sql = """min(struct(
        -apps, studio IN (upper(studio), lower(studio)), NOT contains(trim(studio), ' '),
        length(studio), studio)).studio"""
    credits = save(credits.select("studio", "appid").distinct())
    spellings = save(
        count_spellings(credits).withColumn("id", F.expr("unhex(md5(key))"))
    )
    keys = spellings.groupBy("id", "key").agg(
        F.sum("apps").alias("apps"), F.expr(canonical_name_sql).alias("canonical_name")
    )
    keys = save(keys)
    candidates = save(find_typo_candidates(keys, save, min_established_apps))
    candidate_spellings = spellings.join(
        candidates.select("id").union(candidates.select("intended")), "id", "semi"
    )
    apps = lookup_join(
        credits, save(candidate_spellings.drop("key")), ["studio"], "appid"
    )
    corrections = select_typo_corrections(
        candidates, apps, min_established_apps, min_distinctive_letters
    )
    matched_by_sql = "if(is_typo, 'typo', if(studio = canonical_name, 'itself', 'key'))"
    resolved_keys = (
        keys.join(corrections, "id", "left")
        .selectExpr(
            "id", "nvl(intended, id) AS intended", "intended IS NOT NULL AS is_typo"
        )
        .join(keys.selectExpr("id AS intended", "canonical_name"), "intended")
    )
    return spellings.join(resolved_keys, "id").selectExpr(
        "studio",
        "canonical_name",
        f"{matched_by_sql} AS matched_by",
        "apps AS spelling_apps",
    )


def apply_canonical_names(credits: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Apply the ``resolve_names`` mapping and return distinct (appid, studio_role, studio) rows.

    ``credits`` should be materialized so that Spark has an accurate size estimate.
    """
    joined = lookup_join(
        credits, name_mapping.select("studio", "canonical_name"), ["studio"], "appid"
    )
    return joined.selectExpr(
        "appid", "studio_role", "canonical_name AS studio"
    ).distinct()
