"""Boilerplate line removal with a fixed-depth log-template tree.

1. A line is split into tokens on ASCII whitespace, and tokens with a digit or an ``@`` become ``<*>``.
2. The tree routes the line to a leaf by its token count and then by each of its ``depth`` leading tokens.
3. Within a leaf, a token's support is the number of documents with that token at that position, summed over
   the leaf's distinct lines. A line's reference support is the lowest support among the top ``similarity``
   fraction of its remaining tokens. Tokens with under half that support are variable fields, and become ``<*>`` too.
4. Lines whose template occurs in at least ``min_documents`` documents are dropped. A template shared by fewer
   documents is treated as a duplicated passage: it is kept only in the document with the smallest id.

Supports are sums, so templates do not depend on the order of the lines and no task holds a whole leaf.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.bloom import split_by_bloom_filter
from foldwise.llm.corpus import WHITESPACE_CHARS, unpacked
from foldwise.storage import checkpoint_dataframe

WILDCARD = "<*>"
VARIABLE_TOKEN = r"(?<![^ ])[^ 0-9@]*+[0-9@][^ ]*"


def _document_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("content")).alias("document")


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    return docs.select(_document_key(), "text").select("document", lines)


def _mask_variable_tokens(line: Column) -> Column:
    """Normalise whitespace to single spaces and mask tokens that contain a digit or an ``@``."""
    masked = F.regexp_replace(
        F.regexp_replace(line, f"[{WHITESPACE_CHARS}]+", " "), VARIABLE_TOKEN, WILDCARD
    )
    return F.trim(
        F.when(line.contains("  ") | line.rlike(r"[0-9@\x09-\x0D]"), masked).otherwise(
            line
        )
    )


@dataclass(frozen=True)
class TemplateTree:
    """Finds and drops recurring lines in documents with ``doc_id`` and ``text`` columns.

    Blank lines are never dropped. Rows with the same id and text count as one document, and a template that
    repeats only within one document is kept. With ``keep_first``, a template's first line in the document with
    the smallest id is also kept.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 3
    keep_first: bool = False

    @property
    def _recurs_from(self) -> int:
        return min(self.min_documents, 2)

    def _routed(self, docs: DataFrame) -> DataFrame:
        """Hash each line's ``leaf`` and masked ``form``, keeping only leaves with enough lines to recur."""
        masked = F.col("masked")
        num_spaces = F.octet_length(masked) - F.octet_length(
            F.replace(masked, F.lit(" "))
        )
        leaf = F.xxhash64(num_spaces, F.substring_index(masked, " ", self.depth))
        lines = checkpoint_dataframe(
            _explode_lines(docs)
            .filter(F.col("line").rlike(f"[^{WHITESPACE_CHARS}]"))
            .withColumn("masked", _mask_variable_tokens(F.col("line")))
            .select(
                "document",
                "line_no",
                leaf.alias("leaf"),
                F.xxhash64(masked).alias("form"),
            )
        )
        leaf_stats = lines.groupBy("leaf").agg(
            F.count("*").alias("lines"), (F.min("form") < F.max("form")).alias("mixed")
        )
        frequent_leaves = checkpoint_dataframe(
            leaf_stats.filter(F.col("lines") >= self._recurs_from).drop("lines")
        )
        return checkpoint_dataframe(lines.join(frequent_leaves, "leaf"))

    def _forms(self, docs: DataFrame, routed: DataFrame) -> DataFrame:
        """Return each distinct routed line with its ``masked`` text and its count of ``documents``."""
        examples = checkpoint_dataframe(
            routed.groupBy("leaf", "form", "mixed")
            .agg(
                F.count_distinct("document").alias("documents"),
                F.min(F.struct("document", "line_no")).alias("at"),
            )
            .select("leaf", "form", "mixed", "documents", "at.*")
        )
        candidates, _ = split_by_bloom_filter(
            _explode_lines(docs), examples, F.struct("document", "line_no")
        )
        masked_lines = candidates.select(
            "document", "line_no", _mask_variable_tokens(F.col("line")).alias("masked")
        )
        forms = examples.join(masked_lines, ["document", "line_no"]).dropDuplicates(
            ["leaf", "form"]
        )
        return checkpoint_dataframe(
            forms.drop("document", "line_no").withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )

    def _templates(self, forms: DataFrame) -> DataFrame:
        """Derive the ``template`` for each ``leaf`` and ``form``."""
        tokens = F.split("masked", " ")
        token_rows = (
            forms.filter("mixed")
            .select(
                "serial",
                "leaf",
                "documents",
                F.posexplode(tokens).alias("place", "token"),
            )
            .filter(F.col("place") >= self.depth)
            .select(
                "serial",
                "documents",
                "place",
                F.xxhash64("leaf", "place", "token").alias("cell"),
            )
        )
        token_supports = token_rows.groupBy("cell").agg(
            F.sum("documents").alias("support"), F.count("*").alias("forms")
        )
        shared_tokens = checkpoint_dataframe(
            token_supports.filter("forms > 1").drop("forms")
        )
        form_supports = (
            token_rows.join(shared_tokens, "cell")
            .groupBy("serial")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("support", "place")), asc=False
                ).alias("backing")
            )
        )
        # The support of a token unique to one form is that form's own document count.
        top_k = F.ceil((F.size("tokens") - self.depth) * self.similarity).cast("int")
        reference_support = F.coalesce(
            F.get("backing", top_k - 1)["support"], F.col("documents")
        )
        fixed_positions = F.filter(
            "backing", lambda entry: 2 * entry["support"] >= F.col("backbone")
        )["place"]
        variable_positions = F.array_except(
            F.sequence(F.lit(self.depth), F.size("tokens") - 1), fixed_positions
        )
        template_tokens = F.transform(
            "tokens",
            lambda token, position: F.when(
                F.array_contains("variable", position), WILDCARD
            ).otherwise(token),
        )
        template = F.when(F.col("variable").isNull(), F.col("masked")).otherwise(
            F.array_join(template_tokens, " ")
        )
        return (
            forms.join(form_supports, "serial", "left")
            .withColumn("tokens", tokens)
            .withColumn("backbone", reference_support)
            .withColumn(
                "variable",
                F.when(2 * F.col("documents") < F.col("backbone"), variable_positions),
            )
            .select("leaf", "form", template.alias("template"))
        )

    def _recurring(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the recurring templates, and the ``document`` and ``line_no`` of the lines to drop."""
        routed = self._routed(docs)
        templates = checkpoint_dataframe(
            self._templates(self._forms(docs, routed)).withColumn(
                "kind", F.xxhash64("template")
            )
        )
        lines = checkpoint_dataframe(
            routed.join(templates, ["leaf", "form"]).select(
                "leaf", "kind", "document", "line_no"
            )
        )
        line_key = F.struct("document", "line_no")
        recurring = checkpoint_dataframe(
            lines.groupBy("leaf", "kind")
            .agg(
                F.count_distinct("document").alias("n_documents"),
                F.min(line_key).alias("first"),
            )
            .filter(F.col("n_documents") >= self._recurs_from)
        )
        is_original = (F.col("n_documents") < self.min_documents) & (
            F.col("document") == F.col("first.document")
        )
        should_keep = (
            is_original | (line_key == F.col("first"))
            if self.keep_first
            else is_original
        )
        lines_to_drop = lines.join(recurring, ["leaf", "kind"]).filter(~should_keep)
        template_counts = (
            templates.select("leaf", "kind", "template")
            .distinct()
            .join(recurring, ["leaf", "kind"])
        )
        return template_counts.select("template", "n_documents"), lines_to_drop.select(
            "document", "line_no"
        )

    def templates(self, docs: DataFrame) -> DataFrame:
        """Return every recurring ``template`` with its ``n_documents``."""
        return self._recurring(docs)[0]

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove recurring lines from ``text`` and record their zero-based line numbers in ``dropped_lines``.

        All rows are returned. A null text stays null, and a text that loses all its lines becomes empty.
        """
        line_numbers = F.array_sort(F.collect_set("line_no")).alias("cuts")
        lines_to_drop = checkpoint_dataframe(
            self._recurring(docs)[1].groupBy("document").agg(line_numbers)
        )
        rows = docs.select(_document_key(), F.struct("*").alias("row"))
        candidates, unchanged = split_by_bloom_filter(
            rows, lines_to_drop, F.col("document")
        )
        empty_array = F.array().cast("array<int>")
        annotated = (
            candidates.join(lines_to_drop, "document", "left")
            .withColumns(
                {
                    "cuts": F.coalesce("cuts", empty_array),
                    "lines": F.split("row.text", "\n"),
                }
            )
            .withColumn(
                "kept",
                F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cuts"),
            )
        )
        text = F.array_join(
            F.transform("kept", lambda line_no: F.get("lines", line_no)), "\n"
        )
        cleaned = annotated.withColumn(
            "row",
            F.col("row").withField("text", F.when(F.col("lines").isNotNull(), text)),
        )
        return unpacked(cleaned, dropped_lines=F.col("cuts")).union(
            unpacked(unchanged, dropped_lines=empty_array)
        )
