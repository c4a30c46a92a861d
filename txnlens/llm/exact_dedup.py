"""Exact full-text deduplication that avoids skew from very large duplicate groups.

The digest is used only for partitioning; equality is always checked on the text itself. Duplicates
are combined in three stages, all using built-in aggregations:

1. Each task partially aggregates its own rows before the shuffle.
2. Partial results are merged by digest and salt. Hot digests have many salts; others have one.
3. The per-salt results of hot digests are merged. No other text is shuffled a second time.
"""

from pyspark.sql import DataFrame

from txnlens.llm.corpus import anti_join_documents, deduplicate_by_doc_id
from txnlens.operators.frames import aggregate, project
from txnlens.operators.skew import SALT_COLUMN, HotKeys
from txnlens.sources.scratch import ScratchSpace, store

# Collapse each whitespace run to one space. Single spaces are skipped, as they would not change.
_NORMALISED_TEXT_EXPR = (
    r"regexp_replace(coalesce(text, ''), r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' ')"
)

SHA256_EXPR = "unhex(sha2(content, 256))"


def exact_duplicates(docs: DataFrame, digest: str = SHA256_EXPR) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalisation.

    Returns one row per document: ``doc_id``, ``keep_id`` (the smallest id in its group),
    ``group_size``, ``kept`` and ``digest``. The ``digest`` can be any SQL expression over the
    normalised text ``content``; collisions slow the job down but cannot change the groups.

    Null and empty texts form one group, and long texts are compared in full. Rows are deduplicated
    by ``doc_id``, rows with a null id are dropped, and empty input returns no rows.
    """
    normalised = project(
        deduplicate_by_doc_id(docs), "doc_id", content=_NORMALISED_TEXT_EXPR
    )
    texts = project(normalised, "*", digest=digest)
    with ScratchSpace(docs.sparkSession, "exact-dedup") as scratch:
        digests = scratch.store(texts.drop("content"))
        hot_keys = HotKeys(digests, ["digest"])
        groups = scratch.store(
            _aggregate_duplicates(hot_keys.salt(texts, "spark_partition_id()"))
        )
        members = hot_keys.join(digests, groups.filter("NOT collides"), "doc_id")
        collisions = groups.filter("collides")
        if not collisions.isEmpty():
            members = members.unionByName(
                _match_by_content(texts, collisions, hot_keys)
            )
        members = project(members, "doc_id", "keep_id", "group_size", "digest")
        return store(project(members, "*", kept="doc_id = keep_id"), "exact-duplicates")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the lowest-id document of each ``exact_duplicates`` group, preserving all columns."""
    return anti_join_documents(
        deduplicate_by_doc_id(docs), exact_duplicates(docs).filter("NOT kept")
    )


def _aggregate_duplicates(salted: DataFrame) -> DataFrame:
    """Return one row per distinct text, with ``collides`` set if another text shares its digest."""
    per_salt = aggregate(
        salted, ["digest", SALT_COLUMN, "content"], winner="min(doc_id)", n="count(*)"
    )
    # A group with salt 0 is already fully aggregated, so its id can replace its text as the key.
    partial_groups = project(
        per_salt,
        "digest",
        "winner",
        "n",
        settled=f"if({SALT_COLUMN} = 0, winner, NULL)",
        content=f"if({SALT_COLUMN} = 0, NULL, content)",
    )
    groups = aggregate(
        partial_groups,
        ["digest", "settled", "content"],
        keep_id="min(winner)",
        group_size="sum(n)",
    )
    collision_expr = "count(*) OVER (PARTITION BY digest) > 1"
    return project(groups, "digest", "keep_id", "group_size", collides=collision_expr)


def _match_by_content(
    texts: DataFrame, groups: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Resolve digest collisions by matching documents against each group's canonical text."""
    canonical = groups.join(
        project(texts, keep_id="doc_id", kept_content="content"), "keep_id"
    )
    matches = hot_keys.join(texts, canonical, "doc_id").filter("content = kept_content")
    return matches.drop("content", "kept_content")
