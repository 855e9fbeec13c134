"""Line deduplication using log template mining: lines that differ only in variable fields count as duplicates.

Lines are grouped in a fixed-depth parse tree, first by token count and then by leading tokens, as in Drain
(He et al., 2017). Within a leaf, tokens that are rare at their position become wildcards. Drain finds these
sequentially; here they come from aggregated counts, so the result is order-independent and no task holds a whole leaf.

A few documents can share a short line by chance, but not a long line or a long run of lines. Such a passage counts
as recurring once it appears in two distinct texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm.columns import (
    WORD_CHARACTER,
    select_id_and_text,
    bind_once,
    collect_sorted,
    sanitize_text,
    split_words,
)
from panelrisk.llm.jaccard import SimilarityConfig, cluster_documents
from panelrisk.operators.selection import join_skewed_lookup
from panelrisk.sources import storage
from panelrisk.sources.scratch import ScratchDirectory

WILDCARD = "<*>"
# Tokens that contain a digit or look like an email address or URL are always treated as variable fields.
VARIABLE_MARK = "[0-9@]|://"
VARIABLE_TOKEN = (
    f"(?<!{WORD_CHARACTER}){WORD_CHARACTER}*?(?:{VARIABLE_MARK}){WORD_CHARACTER}*"
)
ROW_KEY_COLUMNS = ["doc_id", "text_key"]


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and recurrence thresholds for template mining.

    The first ``depth`` tokens select the leaf. A template recurs if it appears in ``min_documents`` distinct texts.
    A line is generalized only if a fraction ``min_constant`` of its tokens is constant; otherwise it must match exactly.
    A line or run of lines with more than ``passage_words`` words is a passage, which needs only two distinct texts.
    """

    depth: int = 3
    min_documents: int = 5
    min_constant: float = 0.5
    passage_words: int = 50

    def __post_init__(self) -> None:
        if self.depth < 0 or self.min_documents < 2 or not 0 < self.min_constant <= 1:
            raise ValueError(
                "depth can't be negative, min_documents is at least 2, and min_constant is a share"
            )
        if self.passage_words < 0:
            raise ValueError("passage_words can't be negative")

    def documents_needed(self, n_words: Column) -> Column:
        """Return the number of distinct texts required for a line of this length to count as recurring."""
        return F.when(n_words > self.passage_words, 2).otherwise(self.min_documents)


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    keep_emptied: bool = True,
    near_copies: SimilarityConfig | None = None,
) -> DataFrame:
    """Remove lines that match a recurring template from ``text``, preserving all other columns of ``docs``.

    Lines are split on line feeds. Blank lines and null texts are preserved. Exact duplicates count as one document and
    are cleaned identically. With ``keep_first``, a template's lines are kept in the text with the smallest id, so no
    content is lost from the corpus entirely. If ``keep_emptied`` is false, rows that lose all their words are dropped.

    Pass ``near_copies`` if near-duplicate removal runs next. Stripping a near-duplicate's passages would leave a
    fragment that no longer matches its cluster. It therefore keeps its passages if the first text in its cluster does,
    and otherwise loses all its lines.
    """
    cleaned = _clean_documents(docs, tree, keep_first, near_copies)
    if not keep_emptied:
        cleaned = cleaned.filter(
            F.col("dropped").isNull() | F.col("cleaned").rlike(WORD_CHARACTER)
        )
    return cleaned.select(
        F.col("row").withField("text", F.col("cleaned")).alias("row")
    ).select("row.*")


def report_dropped_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Return ``doc_id``, the ``text`` after ``drop_recurring_lines``, and the zero-based ``dropped_lines`` per row."""
    cleaned = _clean_documents(docs.select("doc_id", "text"), tree, keep_first)
    dropped_lines = F.coalesce("dropped", F.array().cast("array<int>"))
    return cleaned.select(
        "doc_id", F.col("cleaned").alias("text"), dropped_lines.alias("dropped_lines")
    )


def _clean_documents(
    docs: DataFrame,
    tree: TemplateTree,
    keep_first: bool,
    near_copies: SimilarityConfig | None = None,
) -> DataFrame:
    """Return each input ``row`` with its ``dropped`` line numbers and ``cleaned`` text."""
    texts = select_id_and_text(docs, _text_key())
    with ScratchDirectory(docs.sparkSession, "line-templates") as scratch:
        lines = _assign_line_templates(texts, tree, scratch)
        single_lines = lines.select(
            *ROW_KEY_COLUMNS, "template", F.array("number").alias("numbers")
        )
        recurring_lines = _find_recurring_parts(
            single_lines, tree.min_documents, keep_first
        )
        passages = _find_recurring_parts(
            scratch.store(_build_passages(lines, tree)), 2, keep_first
        )
        if near_copies:
            recurring_lines, passages = scratch.store(recurring_lines), scratch.store(
                passages
            )
            passages = _adjust_for_near_duplicates(
                texts, lines, recurring_lines, passages, near_copies, scratch
            )
        lines_to_drop = storage.checkpoint(
            scratch.store(_collect_dropped_lines(recurring_lines.unionByName(passages)))
        )
    return _remove_lines(docs, lines_to_drop)


def _text_key() -> Column:
    return F.xxhash64(sanitize_text()).alias("text_key")


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), _text_key(), F.struct("*").alias("row")
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    text = F.col("row.text")
    cleaned = F.when(F.col("dropped").isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )
    # A shuffle hash join streams the texts, whereas a sort-merge join would have to sort them.
    return join_skewed_lookup(
        keyed_docs, lines_to_drop.hint("shuffle_hash"), ROW_KEY_COLUMNS
    ).withColumn("cleaned", cleaned)


def _assign_line_templates(
    texts: DataFrame, tree: TemplateTree, scratch: ScratchDirectory
) -> DataFrame:
    """Return the row key, line ``number``, ``n_words`` and 64-bit ``template`` hash of each non-blank line.

    Long lines may also have a ``passage_template``.
    """

    def assign_leaf(tokens: Column) -> Column:
        leaf = F.xxhash64(F.size(tokens), F.slice(tokens, 1, tree.depth))
        return F.array(F.struct(leaf.alias("leaf"), F.size(tokens).alias("n_words")))

    lines = scratch.store(
        texts.select(
            *ROW_KEY_COLUMNS,
            F.posexplode(F.split("text", "\n")).alias("number", "line"),
        )
        .filter(F.col("line").rlike(WORD_CHARACTER))
        .select(
            *ROW_KEY_COLUMNS,
            "number",
            F.inline(bind_once(_tokenize_line(F.col("line")), assign_leaf)),
            F.xxhash64("line").alias("line_key"),
        )
    )
    tokenized_lines = scratch.store(
        _tokenize_candidate_lines(
            texts, scratch.store(_select_candidate_lines(lines, tree))
        )
    )
    templated_lines = join_skewed_lookup(
        lines, scratch.store(_extract_templates(tokenized_lines, tree)), ["line_key"]
    )
    template = F.coalesce("template", "line_key").alias("template")
    return scratch.store(
        templated_lines.select(
            *ROW_KEY_COLUMNS, "number", "n_words", template, "passage_template"
        )
    )


def _tokenize_line(line: Column) -> Column:
    masked = F.when(
        line.rlike(VARIABLE_MARK), F.regexp_replace(line, VARIABLE_TOKEN, WILDCARD)
    )
    return split_words(masked.otherwise(line))


def _select_candidate_lines(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Select one occurrence of each candidate line, grouped by row key into ``wanted``.

    A line is a candidate if its leaf has enough lines to recur and they are not all identical.
    """
    leaf_stats = lines.groupBy("leaf", "n_words").agg(
        F.count("*").alias("lines"),
        (F.min("line_key") != F.max("line_key")).alias("is_mixed"),
    )
    has_enough_lines = F.col("lines") >= tree.documents_needed(F.col("n_words"))
    candidate_leaves = leaf_stats.filter(F.col("is_mixed") & has_enough_lines).select(
        "leaf"
    )
    grouped_lines = join_skewed_lookup(
        lines, candidate_leaves, ["leaf"], "semi"
    ).groupBy("leaf", "line_key")
    distinct_lines = grouped_lines.agg(
        F.count_distinct("text_key").alias("documents"),
        F.min(F.struct(*ROW_KEY_COLUMNS, "number")).alias("at"),
    )
    candidates = F.collect_list(F.struct("leaf", "line_key", "documents", "at.number"))
    return distinct_lines.groupBy("at.doc_id", "at.text_key").agg(
        candidates.alias("wanted")
    )


def _tokenize_candidate_lines(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Look up each candidate line in its document and split it into ``tokens``."""

    def with_tokens(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField(
                "tokens", _tokenize_line(lines[line["number"]])
            ),
        )

    candidate_docs = join_skewed_lookup(
        texts, candidates.hint("shuffle_hash"), ROW_KEY_COLUMNS, "inner"
    )
    return (
        candidate_docs.select(F.inline(bind_once(F.split("text", "\n"), with_tokens)))
        .drop("number")
        .distinct()
    )


def _extract_templates(tokenized_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Compute the ``template`` hash for each ``line_key`` that has enough constant tokens.

    A token's support is its document frequency at that position in the leaf. A constant token needs at least half the
    support reached by the line's top ``min_constant`` fraction of tokens, so a frequent field value is still variable.
    It also needs a support of ``min_documents``, or just two for the additional ``passage_template`` of a long line.
    """
    token_key_columns = ["leaf", "position", "token"]
    tokens = tokenized_lines.withColumn(
        "least", tree.documents_needed(F.size("tokens"))
    ).select(
        "leaf",
        "line_key",
        "documents",
        "least",
        F.posexplode("tokens").alias("position", "token"),
    )
    literal_tokens = tokens.filter(F.col("token") != WILDCARD)
    token_support = literal_tokens.groupBy(*token_key_columns, "least").agg(
        F.sum("documents").alias("support")
    )
    frequent_tokens = join_skewed_lookup(
        tokens,
        token_support.filter(F.col("support") >= F.col("least")).drop("least"),
        token_key_columns,
        "inner",
    )
    fields_by_line = frequent_tokens.groupBy("line_key").agg(
        collect_sorted(
            "position",
            value=F.struct(F.xxhash64(*token_key_columns).alias("key"), "support"),
        ).alias("fields")
    )
    min_constant_tokens = F.ceil(F.col("n_words") * tree.min_constant).cast("int")

    def template_hash(fields: Column) -> Column:
        reference_support = F.try_element_at(
            F.sort_array(fields["support"], asc=False), min_constant_tokens
        )
        constant_keys = bind_once(
            reference_support,
            lambda reference: F.filter(
                fields, lambda field: 2 * field["support"] >= reference
            )["key"],
        )
        return F.when(F.size(fields) >= min_constant_tokens, F.xxhash64(constant_keys))

    frequent_fields = F.filter(
        "fields", lambda field: field["support"] >= tree.min_documents
    )
    return fields_by_line.join(
        tokenized_lines.select("line_key", F.size("tokens").alias("n_words")),
        "line_key",
    ).select(
        "line_key",
        bind_once(frequent_fields, template_hash).alias("template"),
        F.when(
            F.col("n_words") > tree.passage_words, template_hash(F.col("fields"))
        ).alias("passage_template"),
    )


def _build_passages(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return row key, ``template`` and line ``numbers`` for the shortest passages starting or ending at each line.

    Together these cover any longer passage, regardless of its offset in the text. Blank lines don't break a passage.
    """
    doc_window = Window.partitionBy(*ROW_KEY_COLUMNS)
    line_spans = lines.distinct().withColumn(
        "end", F.sum("n_words").over(doc_window.orderBy("number"))
    )
    line_spans = line_spans.withColumn("start", F.col("end") - F.col("n_words"))

    def passage_struct(template: Column, line_numbers: Column) -> Column:
        return F.struct(template.alias("template"), line_numbers.alias("numbers"))

    passages = [passage_struct(F.col("passage_template"), F.array("number"))]
    window_words = tree.passage_words
    for window in (
        doc_window.orderBy("start").rangeBetween(0, window_words),
        doc_window.orderBy("end").rangeBetween(-window_words, 0),
    ):
        template = F.when(
            F.sum("n_words").over(window) > window_words,
            F.xxhash64(F.collect_list("template").over(window)),
        )
        passages.append(passage_struct(template, F.collect_list("number").over(window)))
    passages_by_line = line_spans.select(
        *ROW_KEY_COLUMNS, F.array_distinct(F.array(*passages)).alias("found")
    )
    return passages_by_line.select(*ROW_KEY_COLUMNS, F.inline("found")).filter(
        F.col("template").isNotNull()
    )


def _find_recurring_parts(
    parts: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the row key and line ``numbers`` to drop (possibly empty) for each part with a recurring ``template``."""
    template_docs = parts.groupBy("template", "text_key").agg(
        F.min("doc_id").alias("doc_id")
    )
    template_stats = template_docs.groupBy("template").agg(
        F.count("*").alias("documents"), _first_text_key().alias("first")
    )
    recurring_parts = join_skewed_lookup(
        parts,
        template_stats.filter(F.col("documents") >= min_documents),
        ["template"],
        "inner",
    )
    should_keep = F.lit(keep_first) & (F.col("text_key") == F.col("first"))
    return recurring_parts.select(
        *ROW_KEY_COLUMNS,
        F.when(should_keep, F.array()).otherwise(F.col("numbers")).alias("numbers"),
    )


def _first_text_key() -> Column:
    return F.min(F.struct(F.col("doc_id").isNull(), *ROW_KEY_COLUMNS))["text_key"]


def _explode_line_numbers(recurring_parts: DataFrame) -> DataFrame:
    return recurring_parts.select(
        *ROW_KEY_COLUMNS, F.explode("numbers").alias("number")
    )


def _collect_dropped_lines(recurring_parts: DataFrame) -> DataFrame:
    """Collect the sorted, distinct line numbers to remove from each affected row into ``dropped``."""
    return (
        _explode_line_numbers(recurring_parts)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("number")).alias("dropped"))
    )


def _adjust_for_near_duplicates(
    texts: DataFrame,
    lines: DataFrame,
    recurring_lines: DataFrame,
    passages: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Adjust ``passages`` so a near-duplicate loses all lines if its cluster's first text loses any, otherwise none.

    Only texts that share a passage are compared, excluding their ``recurring_lines``, which are dropped regardless.
    """
    candidate_keys = scratch.store(passages.select(*ROW_KEY_COLUMNS).distinct())
    candidate_docs = join_skewed_lookup(
        texts, candidate_keys, ROW_KEY_COLUMNS, "semi"
    ).drop("text_key")
    cleaned_docs = (
        _remove_lines(candidate_docs, _collect_dropped_lines(recurring_lines))
        .select("text_key", "cleaned")
        .toDF("doc_id", "text")
    )
    clusters = (
        cluster_documents(scratch.store(cleaned_docs), similarity)
        .select("doc_id", "component_id")
        .distinct()
    )
    members = join_skewed_lookup(
        candidate_keys, clusters.toDF("text_key", "family"), ["text_key"]
    )
    representatives = members.groupBy("family").agg(_first_text_key().alias("first"))
    affected_keys = (
        _explode_line_numbers(passages)
        .subtract(_explode_line_numbers(recurring_lines))
        .select(F.col("text_key").alias("first"))
        .distinct()
    )
    affected_members = scratch.store(
        join_skewed_lookup(
            members,
            join_skewed_lookup(representatives, affected_keys, ["first"], "semi"),
            ["family"],
            "inner",
        )
    )
    is_representative = F.col("text_key") == F.col("first")
    near_duplicate_lines = join_skewed_lookup(
        lines, affected_members.filter(~is_representative), ROW_KEY_COLUMNS, "semi"
    ).select(*ROW_KEY_COLUMNS, F.array("number").alias("numbers"))
    return join_skewed_lookup(
        passages, affected_members.filter(is_representative), ROW_KEY_COLUMNS, "semi"
    ).unionByName(near_duplicate_lines)
