"""Detect benchmark contamination in training text using winnowing (Schleimer et al., 2003).

In each window of words, the k-gram with the minimum hash is selected as the fingerprint. Selection
depends only on the window, so a window shared by a document and a benchmark item yields the same
fingerprint at the same offset in both, even though only two in seven k-grams are kept. Matching
fingerprints are extended to full windows and compared word by word, so no shared window is missed
and hash collisions cause no false positives. Only Spark built-in functions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelex.llm.corpus import deduplicate_by_doc_id, get_document_texts, sanitize_text
from placelex.operators.joins import join_lookup, join_narrow
from placelex.workspace import materialize_as_table

WINDOW_WORDS = 10
NGRAM_WORDS = 5
CHUNK_WORDS = 512
# Matches digits, lowercase ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )


def _chunk_texts(texts: DataFrame, id_col: str, window_size: int) -> DataFrame:
    """Split each text into bounded chunks of ``words``, overlapping so that no window is lost."""
    chunks_expr = f"""transform(sequence(0, greatest(size(words) - {window_size}, 0), {CHUNK_WORDS}),
        skipped -> struct(skipped, slice(words, skipped + 1, {CHUNK_WORDS + window_size - 1})))"""
    return (
        texts.select(id_col, _extract_words(F.col("text")).alias("words"))
        .selectExpr(id_col, "size(words) AS n_words", f"{chunks_expr} AS pieces")
        .selectExpr(id_col, "n_words", "inline_outer(pieces) AS (skipped, words)")
        .withColumn("hashes", F.expr("transform(words, word -> xxhash64(word))"))
    )


def _winnow(
    chunks: DataFrame, spans: Column, window_size: int, ngram_size: int
) -> DataFrame:
    """Find the offset (``pick``) of the minimum-hash k-gram for each span length and ``start``.

    A k-gram's position is packed into the low bits of its hash, so the minimum also gives the
    position and ties go to the leftmost k-gram. A span shorter than ``window_size`` is treated as a
    single k-gram, and a chunk with too few words yields one row of nulls. Minimums are computed per
    row because Spark generates code for row expressions but interprets lambda functions.
    """
    k = min(ngram_size, window_size)
    hash_expr = " ^ ".join(
        ["hash", *(f"(get(hashes, at + {n}) >> {n})" for n in range(1, k))]
    )
    ranked_expr = f"transform(hashes, (hash, at) -> (({hash_expr}) << 31) | at)"
    starts_expr = "if(size(words) < span, NULL, sequence(0, size(words) - span))"

    def min_hash_offset(start: str) -> Column:
        ngrams = ", ".join(
            f"get(ranked, {start} + {n})" for n in range(window_size - k + 1)
        )
        return F.expr(
            f"if(span = {window_size}, int(least(NULL, {ngrams}) & 2147483647), {start})"
        )

    fingerprint_expr = f"xxhash64(span, slice(hashes, pick + 1, least(span, {k})))"
    return (
        chunks.withColumn("ranked", F.expr(ranked_expr))
        .withColumn("span", F.explode_outer(spans))
        .withColumn("start", F.explode_outer(F.expr(starts_expr)))
        .withColumns(
            {
                "pick": min_hash_offset("start"),
                "previous_pick": min_hash_offset("start - 1"),
            }
        )
        .withColumn("fingerprint", F.expr(fingerprint_expr))
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return each item's distinct windows, with the fingerprint and its word offset (``lead``).

    Short items are fingerprinted on their first 1, 2, 4, ... words, up to ``ngram_size``, to limit
    the number of span lengths that must be searched in each document.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    )
    length = F.least("n_words", F.lit(window_size))
    chunks = _chunk_texts(items, "item_id", window_size).withColumn("length", length)
    span_expr = f"if(length = {window_size}, {window_size}, 1 << (length(bin(least(length, {ngram_size}))) - 1))"
    winnowed = _winnow(chunks, F.array(F.expr(span_expr)), window_size, ngram_size)
    full_windows = winnowed.filter("start + length <= size(words)")
    passage_expr = "concat_ws(' ', slice(words, start + 1, length)) AS passage"
    columns = (
        "item_id",
        "span",
        "fingerprint",
        "pick - start AS lead",
        "length",
        passage_expr,
    )
    return full_windows.selectExpr(*columns).distinct()


def _fingerprint_documents(
    texts: DataFrame, spans: list[int], window_size: int, ngram_size: int
) -> DataFrame:
    """Return fingerprints with their context words, flagging one row per document ``is_first``."""
    windows = _winnow(
        _chunk_texts(texts, "doc_id", window_size),
        F.lit(spans),
        window_size,
        ngram_size,
    )
    selected = windows.filter("coalesce(start, 0) = 0 OR pick != previous_pick")
    max_offset = max(window_size - ngram_size, 0)
    return selected.selectExpr(
        "doc_id",
        "n_words",
        f"skipped = 0 AND span = {spans[0]} AND coalesce(start, 0) = 0 AS is_first",
        "skipped + pick AS at",
        "fingerprint",
        f"least(pick, {max_offset}) AS before",
        f"concat_ws(' ', slice(words, greatest(pick - {max_offset}, 0) + 1, {max_offset + window_size})) context",
    )


def _extend_hits(hits: DataFrame) -> DataFrame:
    """Extend each fingerprint hit to the document passages aligned with its benchmark windows."""
    exploded = hits.selectExpr(
        "doc_id", "at", "before", "context", "inline(placements)"
    )
    return exploded.filter("lead <= before").selectExpr(
        "doc_id",
        "at - lead AS start",
        "length",
        "concat_ws(' ', slice(split(context, ' '), before - lead + 1, length)) AS passage",
    )


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_hit, spans)``: the matched word count and contiguous matched ranges."""
    covered_expr = """array_sort(array_distinct(flatten(
        collect_set(sequence(start, start + length - 1))))) AS hit"""
    starts_expr = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1) AS start"
    last_words_expr = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    bounds = matches.groupBy("doc_id").agg(F.expr(covered_expr))
    bounds = bounds.selectExpr(
        "*", starts_expr, f"transform({last_words_expr}, word -> word + 1) AS end"
    )
    return bounds.selectExpr(
        "doc_id", "size(hit) AS n_hit", "arrays_zip(start, end) AS spans"
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Report benchmark overlap as ``(doc_id, n_words, n_hit, spans, item_ids)`` per document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Documents are searched for every
    ``window_size`` consecutive words of an item, or the whole item if it is shorter. Matching
    ignores ASCII case and treats ASCII punctuation as whitespace. ``n_hit`` counts the words covered
    by any match, and ``spans`` holds their contiguous ranges as zero-based word offsets with
    exclusive ends. ``item_ids`` lists the matched items as sorted strings.

    Null and empty texts have no words and match nothing. Items sharing an ID count as one, and
    items with a null ID produce hits but are not listed. Null and duplicate document IDs are handled
    by ``deduplicate_by_doc_id``. Other columns are ignored, and either table may be empty.
    """
    windows = materialize_as_table(
        _build_benchmark_windows(benchmark, window_size, ngram_size)
    )
    spans = sorted(windows.agg(F.collect_set("span")).first()[0]) or [window_size]
    placements = F.collect_set(F.struct("lead", "length")).alias("placements")
    benchmark_index = materialize_as_table(
        windows.groupBy("fingerprint").agg(placements)
    )

    fingerprints = _fingerprint_documents(
        get_document_texts(documents), spans, window_size, ngram_size
    )
    joined = join_narrow(fingerprints, benchmark_index, "fingerprint", "left")
    hits = materialize_as_table(joined.filter("is_first OR placements IS NOT NULL"))

    join_keys = ["passage", "length"]
    matches = join_lookup(
        _extend_hits(hits), windows.select(*join_keys).distinct(), join_keys, "semi"
    )
    item_matches = join_lookup(matches.drop("start").distinct(), windows, join_keys)
    items = item_matches.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    report = hits.filter("is_first").join(
        _merge_hit_spans(matches).join(items, "doc_id"), "doc_id", "left"
    )
    return report.selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(coalesce(n_hit, 0)) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate by ``doc_id`` and drop documents with a benchmark match, keeping all columns."""
    contaminated_ids = (
        find_contamination(documents, benchmark, window_size)
        .filter("n_hit > 0")
        .select("doc_id")
    )
    return join_narrow(
        deduplicate_by_doc_id(documents),
        materialize_as_table(contaminated_ids),
        "doc_id",
        "anti",
    )
