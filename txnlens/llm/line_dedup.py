"""Remove boilerplate lines that occur in many documents, using only built-in expressions.

Texts are split on line feeds. Lines are normalised by trimming whitespace and lowercasing ASCII
letters, then compared by a SHA-256 hash truncated to 128 bits. Blank lines are always kept, and a
line counts once per document regardless of how often it occurs there.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from txnlens.functions.values import literal
from txnlens.llm.corpus import WHITESPACE, select_texts, deduplicate_by_doc_id
from txnlens.llm.line_index import LineIndex
from txnlens.operators.frames import aggregate, project
from txnlens.operators.skew import salted_join
from txnlens.sources.scratch import ScratchSpace, store

_LINES_EXPR = r"split(text, '\n', -1)"
_STRIPPED_LINES_EXPR = (
    f"transform({_LINES_EXPR}, line -> btrim(line, {literal(WHITESPACE)}))"
)
# lower() is much faster than translate(), but would also change non-ASCII letters.
_LINE_KEY_EXPR = (
    "if(octet_length(line) = length(line), lower(line), "
    f"translate(line, '{ascii_uppercase}', '{ascii_lowercase}'))"
)
_BLANK_LINE_HASH = "X''"
_LINE_HASH_EXPR = (
    f"if(line = '', {_BLANK_LINE_HASH}, unhex(left(sha2({_LINE_KEY_EXPR}, 256), 32)))"
)
_LINE_HASHES_EXPR = f"transform({_STRIPPED_LINES_EXPR}, line -> {_LINE_HASH_EXPR})"


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = 4
) -> DataFrame:
    """Remove every occurrence of the lines that appear in at least ``min_docs`` documents.

    The corpus is loaded into a new ``LineIndex`` in ``batches`` parts, which bounds the size of
    each shuffle without affecting the result. Returns one row per document: ``doc_id``, ``n_lines``
    (before removal), ``n_dropped`` and the remaining ``text``.

    A null or empty text counts as one blank line, and a text with all lines removed becomes empty.
    Long texts are processed in full. Rows are deduplicated by ``doc_id``, rows with a null id are
    dropped, and empty input returns no rows.
    """
    if batches < 1:
        raise ValueError(f"need at least one batch, got {batches}")
    texts = select_texts(deduplicate_by_doc_id(docs))
    hashed = project(_hash_lines(texts), "*", batch=f"pmod(hash(doc_id), {batches})")
    with ScratchSpace(docs.sparkSession, "line-dedup") as scratch:
        hashed = scratch.store(hashed, partition_by=["batch"])
        index = LineIndex(docs.sparkSession, scratch.new_path(), min_docs)
        for batch_id in range(batches):
            index.add(
                batch_id,
                _get_distinct_line_hashes(hashed.filter(f"batch = {batch_id}")),
            )
        return _rebuild_texts(texts, _find_retained_lines(hashed, index))


def add_and_clean_batch(index: LineIndex, batch_id: int, docs: DataFrame) -> DataFrame:
    """Add new documents to a persistent ``index`` and strip the boilerplate known so far from them.

    The output columns and edge case handling match ``drop_repeated_lines``.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    with ScratchSpace(docs.sparkSession, "line-dedup") as scratch:
        hashed = scratch.store(_hash_lines(texts))
        index.add(batch_id, _get_distinct_line_hashes(hashed))
        return _rebuild_texts(texts, _find_retained_lines(hashed, index))


def _hash_lines(texts: DataFrame) -> DataFrame:
    return project(texts, "doc_id", line_hashes=_LINE_HASHES_EXPR)


def _get_distinct_line_hashes(hashed: DataFrame) -> DataFrame:
    # array_distinct takes quadratic time on binary values, but linear time on strings.
    distinct_expr = "array_distinct(CAST(line_hashes AS array<string>))"
    lines = project(
        hashed, line_hash=f"explode(CAST({distinct_expr} AS array<binary>))"
    )
    return lines.filter(f"line_hash != {_BLANK_LINE_HASH}")


def _find_retained_lines(hashed: DataFrame, index: LineIndex) -> DataFrame:
    """Return the non-boilerplate ``line_numbers`` of each document that has any."""
    lines = hashed.selectExpr(
        "doc_id", "posexplode(line_hashes) AS (number, line_hash)"
    )
    retained = salted_join(
        lines, index.boilerplate(), ["line_hash"], "doc_id, number", "left_anti"
    )
    line_numbers = aggregate(
        retained, ["doc_id"], line_numbers="sort_array(collect_list(number))"
    )
    return store(line_numbers, "surviving-lines")


def _rebuild_texts(texts: DataFrame, retained_lines: DataFrame) -> DataFrame:
    joined = texts.join(retained_lines, "doc_id", "left")
    doc_lines = project(
        joined, "doc_id", lines=_LINES_EXPR, kept="coalesce(line_numbers, array())"
    )
    return project(
        doc_lines,
        "doc_id",
        n_lines="bigint(size(lines))",
        n_dropped="bigint(size(lines) - size(kept))",
        text=r"array_join(transform(kept, number -> lines[number]), '\n')",
    )
