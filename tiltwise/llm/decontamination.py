"""Benchmark decontamination by templates, with SQL functions alone.

Numbers, names and units become typed placeholders, so "Tom ran 5 km" and "Mary Ann ran twenty-two
miles" have one template. Windows of a template are hash-joined with those of the benchmark. Windows
that line up with an item in the same way form a match, and a match counts only if its slots are
filled consistently: where the item repeats a value, the document must repeat its own.

Wording that many items share, such as an instruction, belongs to none of them. Its windows stay out
of the join, so it flags nothing and the hits of a document do not grow with the benchmark.
"""

import math
import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    lit,
    min_by,
    octet_length,
    size,
    struct,
)

from tiltwise.llm.bloom import MAX_FILTER_BYTES
from tiltwise.llm.corpus import text_or_empty
from tiltwise.llm.removal import apply_keep_decisions, row_hash
from tiltwise.llm.salting import salted_join
from tiltwise.llm.templates import (
    is_slot,
    tokenize_and_encode,
    slot_value,
    hash_windows,
)
from tiltwise.session import MAX_BROADCAST_ROWS, checkpoint

# So much text of items, with its some hundred thousand windows, is indexed by one task.
_ITEM_BYTES_PER_TASK = 128 << 10

# A window's tokens and the ``borders`` of its places among all tokens; then the value at place i.
_EXCERPT_EXPRS = (
    "slice(tokens, starts[position] + 1, starts[position + width] - starts[position]) AS excerpt",
    "slice(starts, position + 1, width + 1) AS borders",
)
_SLOT_VALUE_SQL = slot_value(
    "slice(excerpt, borders[i] - borders[0] + 1, borders[i + 1] - borders[i])"
)


@dataclass(frozen=True)
class Decontaminator:
    """Finds benchmark items in documents, also with other case, punctuation or parameters.

    A number or name of up to three tokens takes one place in a template, as any other token does.
    An item's *own* tokens are those in no window that over ``max_sharing`` different items have. A
    document holds an item if consistent matches of ``window`` places cover ``min_tokens`` of its
    own tokens or ``min_coverage`` of them, and ``min_wording`` that are no slots, or all such.
    The far end of a long list of values is not needed for coverage. The consistency of a match is
    its number of distinct slot values, on the side that has fewer, per distinct pair of values.

    An item that is shorter than a window or has no own tokens must be matched whole, and verbatim
    if it has under ``min_template_places``. One of under ``min_item_tokens`` is too common to tell
    anything: it causes a warning and is listed by ``unsearchable_items``.

    Window hashes of a benchmark are broadcast up to ``max_broadcast_windows``, so that only hits
    are shuffled; a larger benchmark is joined by a salted shuffle, with the same result.

    Null and empty texts and items match nothing, and long ones are searched whole. Rows with null
    or repeated ids are each judged by their own text. A repeated item counts once, under its
    highest id, and so does the template of items that differ only in their values. Of equally well
    covered items the least changed is the best, then the highest id. Other columns are ignored.
    Without items every document is clean, and no documents give no rows.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_consistency: float = 0.8
    min_wording: int = 3
    min_template_places: int = 5
    min_item_tokens: int = 3
    max_sharing: int = 10
    max_broadcast_windows: int = 4_000_000

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """A row for each item of ``benchmark`` (``item_id``, ``text``) in each document.

        It has ``doc_id``, ``row_hash``, ``item_id``, the item's ``matched_tokens`` and
        ``coverage``, the document's ``first_token`` of the match, and ``changed_slots``, which is
        0 for a verbatim copy.
        """
        return self._covered_items(self._consistent_matches(self.hits(docs, benchmark)))

    def contamination(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """For every row: whether it is ``contaminated``, its ``n_items``, and the best covered."""
        merits = (
            "coverage",
            "matched_tokens",
            -col("changed_slots"),
            "item_id",
            "changed_slots",
        )
        found = (
            self.matches(docs, benchmark)
            .groupBy(
                col("doc_id").alias("found_id"), col("row_hash").alias("found_hash")
            )
            .agg(expr("count(*) AS n_items"), F.max(struct(*merits)).alias("best"))
        )
        is_same = expr("row_hash = found_hash AND doc_id <=> found_id")
        return (
            docs.select("doc_id", row_hash())
            .join(found, is_same, "left")
            .selectExpr(
                "doc_id",
                "n_items IS NOT NULL AS contaminated",
                "coalesce(n_items, 0) AS n_items",
                "best.item_id",
                "coalesce(best.coverage, 0) AS coverage",
                "coalesce(best.changed_slots, 0) AS changed_slots",
            )
        )

    def drop_contaminated(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        max_filter_bytes: int = MAX_FILTER_BYTES,
    ) -> DataFrame:
        """The rows, with all their columns, that hold no item."""
        verdicts = self.matches(docs, benchmark).withColumn("stays", lit(False))
        return apply_keep_decisions(docs, verdicts, max_filter_bytes)

    def unsearchable_items(self, benchmark: DataFrame) -> DataFrame:
        """``item_id`` and ``n_tokens`` of the items that are too short to be looked for."""
        read = tokenize_and_encode(benchmark.select("item_id", text_or_empty())).where(
            "verbatim"
        )
        sizes = read.selectExpr("item_id", "size(tokens) AS n_tokens")
        return sizes.where(col("n_tokens") < self.min_item_tokens)

    def hits(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """A row for each window of a document and each window of an item that has the same hash."""
        n_bytes = benchmark.agg(F.sum(octet_length(text_or_empty()))).first()[0]
        n_tasks = math.ceil((n_bytes or 1) / _ITEM_BYTES_PER_TASK)
        index = self._index(self._item_windows(benchmark, n_tasks), n_tasks)
        n_windows, widths = index.agg(count("*"), collect_set("width")).first()
        texts = docs.select("doc_id", row_hash(), text_or_empty())
        found = hash_windows(
            tokenize_and_encode(texts), sorted(widths) or [self.window]
        )
        if n_windows <= self.max_broadcast_windows:
            found = found.join(broadcast(index.select("key")), "key", "left_semi")
        found = found.selectExpr(
            "doc_id", "row_hash", "key", "verbatim", "position", *_EXCERPT_EXPRS
        )
        if n_windows <= min(self.max_broadcast_windows, MAX_BROADCAST_ROWS):
            return found.join(broadcast(index), "key")
        found = checkpoint(found)
        entries = collect_list(struct(*index.drop("key").columns)).alias("entries")
        sizes = found.groupBy("key").count()
        keys = checkpoint(index.groupBy("key").agg(entries).join(sizes, "key"))
        joined = salted_join(
            found, keys, "key", found.count(), "count", spread_by="row_hash"
        )
        return joined.select(*found.columns, inline("entries"))

    def _item_windows(self, benchmark: DataFrame, n_tasks: int) -> DataFrame:
        """Every window of every item, with the values of its ``slots``.

        Names are told by their capitals, so items are also read in lower and in upper ``case``.
        Readings have the same ``shape`` if their codes are equal, and the same ``pattern`` if they
        also repeat values in the same slots.
        """
        items = benchmark.groupBy(text_or_empty()).agg(
            F.max("item_id").alias("item_id")
        )
        cases = items.coalesce(n_tasks).selectExpr(
            "struct(item_id, xxhash64(text) AS item_hash) AS item",
            "posexplode(array(text, lower(text), upper(text))) AS (`case`, text)",
        )
        places = "slice(starts, 1, size(starts) - 1)"
        value = slot_value("slice(tokens, start + 1, starts[i + 1] - start)")
        values = f"transform({places}, (start, i) -> if({is_slot('codes[start]')}, {value}, NULL))"
        repeats = "transform(`values`, value -> array_position(`values`, value))"
        in_slots = f"filter(sequence(0, size(codes)), i -> {is_slot('get(codes, i)')})"
        read = checkpoint(
            tokenize_and_encode(cases)
            .selectExpr("*", f"{values} AS `values`")
            .selectExpr(
                "*", f"xxhash64(transform({places}, start -> codes[start])) AS shape"
            )
            .selectExpr("*", f"xxhash64(shape, {repeats}) AS pattern")
            .withColumn(
                "in_slots", expr(f"if(NOT verbatim AND `case` = 0, {in_slots}, NULL)")
            )
            .withColumn("in_slots", expr("max(in_slots) OVER (PARTITION BY item)"))
            .coalesce(n_tasks)
        )
        is_short = size("tokens").between(1, self.min_item_tokens - 1)
        if n_short := read.where("verbatim AND `case` = 0").where(is_short).count():
            warnings.warn(
                f"{n_short} benchmark items are too short; see unsearchable_items."
            )
        widths = list(range(min(self.min_item_tokens, self.window), self.window + 1))
        return checkpoint(
            hash_windows(read, widths)
            .where(f"width = least(size(starts) - 1, {self.window})")
            .where(f"verbatim OR width >= {min(self.min_template_places, self.window)}")
            .withColumn(
                "covered", expr("sequence(start, starts[position + width] - 1)")
            )
            .selectExpr(
                *(
                    "key",
                    "width",
                    "item",
                    "`case`",
                    "verbatim",
                    "shape",
                    "pattern",
                    "covered",
                ),
                "position AS item_position",
                "slice(`values`, position + 1, width) AS slots",
                "array_except(covered, in_slots) AS wording",
            )
        )

    def _index(self, item_windows: DataFrame, n_tasks: int) -> DataFrame:
        """The windows that tell of one item or a few, with the own tokens that they cover."""

        def stored(rows: DataFrame) -> DataFrame:
            return checkpoint(rows.coalesce(n_tasks))

        def joinable(rows: DataFrame) -> DataFrame:
            """What one task indexes is small enough to broadcast."""
            return broadcast(rows.coalesce(1)) if n_tasks == 1 else rows

        shapes = (
            item_windows.select("key", "case", "shape").distinct().coalesce(n_tasks)
        )
        is_shared = (count("*") > self.max_sharing).alias("is_shared")
        sharing = shapes.groupBy("key", "case").agg(is_shared)
        marked = stored(item_windows.join(joinable(sharing), ["key", "case"]))
        items = (
            marked.where("`case` = 0")
            .groupBy("item")
            .agg(
                _array_union_agg("covered").alias("tokens"),
                _array_union_agg("if(is_shared, covered, NULL)").alias("shared"),
                _array_union_agg("if(size(wording) > 0, covered, NULL)").alias(
                    "near_wording"
                ),
                size(_array_union_agg("wording")).alias("n_wording"),
            )
            .selectExpr("*", "size(shared) = size(tokens) AS is_whole")
            .selectExpr(
                "*", "if(is_whole, tokens, array_except(tokens, shared)) AS own"
            )
            .selectExpr("*", "size(array_intersect(own, near_wording)) AS n_near")
            .selectExpr("*", "if(n_near > 0, n_near, size(own)) AS n_own")
            .select(
                "item", "own", struct("n_own", "n_wording", "is_whole").alias("needs")
            )
        )
        standing_in = item_windows.groupBy("pattern", "verbatim").agg(
            F.max("item").alias("item")
        )
        return stored(
            marked.join(joinable(standing_in), standing_in.columns, "left_semi")
            .join(joinable(items), "item")
            .withColumn("covered", array_intersect("covered", "own"))
            .where("needs.is_whole OR NOT is_shared AND size(covered) > 0")
            .groupBy(
                "key", "width", "item", "needs", "item_position", "covered", "wording"
            )
            .agg(min_by("slots", "case").alias("slots"))
        )

    def _consistent_matches(self, hits: DataFrame) -> DataFrame:
        """Group hits by how they line up. A group is no larger than its item.

        A value at a window's ``edge`` may have run into the text around it, as in "Question: Tom".
        So it is taken for the item's value, or for another of its slot, if one holds the other.
        """
        found = f"if(slot IS NULL, NULL, struct(slot, {_SLOT_VALUE_SQL} value, i IN (0, width - 1) edge))"
        value = f"if(fill.edge AND {_either_contains('fill.slot', 'fill.value')}, fill.slot, fill.value)"
        fills = (
            f"transform(array_compact(transform(slots, (slot, i) -> {found})), "
            f"fill -> struct(fill.slot AS slot, {value} AS value, fill.edge AS edge))"
        )
        is_same = f"other.slot = fill.slot AND {_either_contains('other.value', 'fill.value')}"
        is_repeat = (
            f"fill.edge AND exists(fills, other -> NOT other.edge AND {is_same})"
        )
        n_values = (
            "least(size(array_distinct(fills.slot)), size(array_distinct(fills.value)))"
        )
        return (
            hits.withColumn("fills", expr(fills))
            .withColumn("shift", expr("position - item_position"))
            .groupBy("doc_id", "row_hash", "item", "needs", "verbatim", "shift")
            .agg(
                *(
                    _array_union_agg(name).alias(name)
                    for name in ("covered", "wording", "fills")
                ),
                F.min(col("borders")[0]).alias("first_token"),
            )
            .withColumn("fills", expr(f"filter(fills, fill -> NOT ({is_repeat}))"))
            .where(expr(n_values) >= self.min_consistency * size("fills"))
        )

    def _covered_items(self, matches: DataFrame) -> DataFrame:
        changes = _array_union_agg(
            "filter(fills, fill -> fill.slot != fill.value).slot"
        )
        is_enough = (
            f"matched_tokens >= {self.min_tokens} OR coverage >= {self.min_coverage}"
        )
        return (
            matches.groupBy("doc_id", "row_hash", "item", "needs")
            .agg(
                size(_array_union_agg("covered")).alias("matched_tokens"),
                size(_array_union_agg("wording")).alias("matched_wording"),
                F.min("first_token").alias("first_token"),
                size(changes).alias("changed_slots"),
            )
            .selectExpr(
                "*",
                "item.item_id",
                "least(matched_tokens / needs.n_own, 1) AS coverage",
            )
            .where(f"if(needs.is_whole, coverage = 1, {is_enough})")
            .where(f"matched_wording >= least(needs.n_wording, {self.min_wording})")
            .drop("item", "needs", "matched_wording")
        )


def _either_contains(one: str, other: str) -> str:
    one, other = (f"concat(' ', {value}, ' ')" for value in (one, other))
    return f"(contains({one}, {other}) OR contains({other}, {one}))"


def _array_union_agg(arrays: str) -> Column:
    return array_distinct(flatten(collect_set(expr(arrays))))
