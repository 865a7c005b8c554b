"""Corpus-wide deduplication of spans of consecutive lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.functions.sql import literal
from stayline.llm.tables import KEY, join_to_documents, with_document_key, save

_SPLIT_LINES_EXPR = r"split({}, '\n')"
_WHITE_SPACE = literal(" \t\v\f\r")


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate every span of ``window`` consecutive lines across the corpus, keeping the first occurrence.

    Returns all rows and columns, with the deduplicated ``text`` and ``removed_lines``: the merged spans of
    removed line numbers, zero-based with ``stop`` exclusive. An existing column of that name is replaced.

    Windows overlap. They skip blank lines, which are removed only if they lie inside a span, and ignore
    leading and trailing whitespace. The first occurrence is the one with the lowest ``doc_id`` (nulls first,
    ties broken by text hash) and then line number, so duplicates within a document are also removed. Duplicate
    rows count as one document and get the same result. Null and empty texts, and those with fewer lines than
    a window, are unchanged. Long texts are processed in full; a text with every line removed becomes empty.
    """
    annotated_doc = F.col("doc").withField(
        "removed_lines", F.expr("nvl(spans, array())")
    )
    return (
        _remove_duplicate_spans(docs, window)
        .select(annotated_doc.alias("doc"))
        .select("doc.*")
    )


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but keep the input schema and drop rows that become blank."""
    return (
        _remove_duplicate_spans(docs, window)
        .filter(r"spans IS NULL OR doc.text RLIKE '\\S'")
        .select("doc.*")
    )


def _remove_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one line")
    spans = save(
        _merge_spans(_find_duplicate_windows(_hash_line_windows(docs, window))),
        "repeated-lines",
    )
    retained_lines_expr = """zip_with(
        array_prepend(spans.stop, 0), array_append(spans.start, size(lines)),
        (start, stop) -> slice(lines, start + 1, stop - start))"""
    # Bind the lines to a lambda variable via a single-element array, so the text is split once, not once per span.
    deduped_text_expr = rf"transform(array({_SPLIT_LINES_EXPR.format('doc.text')}), lines -> array_join(flatten({retained_lines_expr}), '\n'))[0]"
    text = F.expr(f"if(spans IS NULL, doc.text, {deduped_text_expr})")
    joined = join_to_documents(with_document_key(docs), spans, "left")
    return joined.select(F.col("doc").withField("text", text).alias("doc"), "spans")


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each window's span and 128-bit hash, so duplicates can be found without shuffling the text."""
    index_line_expr = f"(line, number) -> named_struct('number', number, 'content', btrim(line, {_WHITE_SPACE}))"
    hash_args = ", ".join(
        f"lines[first + {offset}].content" for offset in range(window)
    )
    window_struct_expr = f"""named_struct(
        'start', lines[first].number,
        'stop', lines[first + {window - 1}].number + 1,
        'digest', struct(xxhash64(0, {hash_args}), xxhash64(1, {hash_args})))"""
    starts_expr = (
        f"if(size(lines) < {window}, NULL, sequence(0, size(lines) - {window}))"
    )
    return docs.selectExpr(
        KEY,
        f"filter(transform({_SPLIT_LINES_EXPR.format('text')}, {index_line_expr}), line -> line.content != '') AS lines",
    ).selectExpr(
        "key", f"inline(transform({starts_expr}, first -> {window_struct_expr}))"
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return every occurrence of each digest except the first.

    A window may appear in most documents. To avoid skew, occurrences are ranked within each input partition,
    then only the first from each is ranked globally. Duplicate rows are dropped, so each partition contributes one.
    """
    rank_spec = Window.partitionBy("digest", "heat").orderBy("key", "start")
    return (
        windows.withColumn("heat", F.spark_partition_id())
        .withColumns(
            {"rank": F.rank().over(rank_spec), "row": F.row_number().over(rank_spec)}
        )
        .filter("rank = row")
        .withColumn("heat", F.when(F.col("rank") > 1, F.col("heat")))
        .withColumn("stays", F.col("heat").isNull() & (F.rank().over(rank_spec) == 1))
        .filter("NOT stays")
    )


def _merge_spans(windows: DataFrame) -> DataFrame:
    """Merge each document's windows into disjoint spans. Sorting them by start also sorts them by stop."""
    starts_expr = "filter(found, (span, place) -> place = 0 OR span.start > found[place - 1].stop).start"
    stops_expr = "filter(found, (span, place) -> place = size(found) - 1 OR span.stop < found[place + 1].start).stop"
    return (
        windows.groupBy("key")
        .agg(F.expr("sort_array(collect_set(struct(start, stop))) AS found"))
        .selectExpr(
            "key",
            f"zip_with({starts_expr}, {stops_expr}, (start, stop) -> struct(start, stop)) AS spans",
        )
    )
