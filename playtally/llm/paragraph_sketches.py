"""Document fingerprints that support recovering the paragraph-level difference between two versions.

A fingerprint encodes a sketch of the text's paragraph digests: an invertible Bloom lookup table (Goodrich and
Mitzenmacher, 2011). Each digest is added to three cells, each storing a count, the XOR of its digests and the XOR of
their checksums. Subtracting two sketches cancels all shared digests, however many there are. Peeling then recovers
the rest (Eppstein et al., 2011). If peeling stalls, both sketches are rebuilt at four times the width.

Everything is a column expression, so no shuffle is needed. Sketches are sparse, storing only non-empty cells in
`slot` order, so their cost does not depend on their width.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from playtally.functions.columns import ColumnLike, as_column
from playtally.llm.columns import let, text_or_empty, with_struct_fields

SKETCH_WIDTH = 16
PARAGRAPH_BREAK = "\n"

_NUM_HASHES = 3
_GROWTH_FACTOR = 4
_MAX_WIDTH = 1 << 40
# A sketch that is not overloaded peels in O(log log n) steps. One that needs more steps is widened.
_PEELING_STEPS = 12
_CELL_FIELDS = ("slot", "count", "digests", "checksums")


def paragraph_digests(text: ColumnLike, separator: str = PARAGRAPH_BREAK) -> Column:
    """Return the distinct XXH64 digests of the text's trimmed, non-blank paragraphs."""
    paragraphs = transform(
        split(text_or_empty(text), separator), lambda line: btrim(line, lit(" \t\r\n"))
    )
    return array_distinct(
        transform(array_remove(paragraphs, ""), lambda paragraph: xxhash64(paragraph))
    )


def build_sketch(digests: Column, width: Column | int = SKETCH_WIDTH) -> Column:
    """Build a sketch from distinct digests, with `width` cells for each of the three hash functions."""
    return _sum_cells(
        _entries(transform(digests, lambda digest: _item(digest, lit(1))), lit(width))
    )


def encode(sketch: Column) -> Column:
    """Serialise a sketch as four hexadecimal numbers per cell. The sketch of an empty text is encoded as `-`."""
    cells = transform(
        sketch,
        lambda cell: concat_ws(".", *(F.hex(cell[field]) for field in _CELL_FIELDS)),
    )
    return let(
        lower(array_join(cells, " ")),
        lambda text: when(text == "", "-").otherwise(text),
    )


def decode(fingerprint: ColumnLike) -> Column:
    """Parse the output of `encode` back into a sketch."""

    def parse_cell(hex_values: Column) -> Column:
        return _cell(
            *(
                conv(hex_values[i], 16, -10).cast("bigint")
                for i in range(len(_CELL_FIELDS))
            )
        )

    cells = array_remove(split(as_column(fingerprint), " "), "-")
    return transform(cells, lambda text: let(split(text, r"\."), parse_cell))


def fingerprint(text: ColumnLike, width: int = SKETCH_WIDTH) -> Column:
    """Return a bounded-length string that is equal for texts with the same set of paragraphs. Null counts as empty."""
    return encode(build_sketch(paragraph_digests(text), width))


def subtract(sketch: Column, other: Column) -> Column:
    return _sum_cells(concat(sketch, _negate_cells(other)))


def decode_sketch(difference: Column, width: Column | int = SKETCH_WIDTH) -> Column:
    """Recover the digests `removed` (only in the first sketch) and `added` (only in the second) from a difference.

    If `complete` is false, the sketches were too narrow and the lists are partial.
    """

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksums"] == _checksum(cell["digests"])
        )

    def peel(state: Column, _: Column) -> Column:
        def remove_items(items: Column) -> Column:
            remaining = _sum_cells(
                concat(state["cells"], _negate_cells(_entries(items, lit(width))))
            )
            return build_state(
                remaining, concat(state["items"], items), size(items) == 0
            )

        pure_items = transform(
            F.filter(state["cells"], is_pure),
            lambda cell: _item(cell["digests"], cell["count"]),
        )
        is_done = state["stuck"] | (size(state["cells"]) == 0)
        return when(is_done, state).otherwise(
            let(_distinct_items(pure_items), remove_items)
        )

    def build_state(cells: Column, items: Column, stuck: Column) -> Column:
        return struct(cells.alias("cells"), items.alias("items"), stuck.alias("stuck"))

    def build_result(state: Column) -> Column:
        def get_digests(sign: int) -> Column:
            return sort_array(
                F.filter(state["items"], lambda item: item["sign"] == sign)["digest"]
            )

        complete = size(state["cells"]) == 0
        return struct(
            get_digests(1).alias("removed"),
            get_digests(-1).alias("added"),
            complete.alias("complete"),
        )

    initial_state = build_state(
        difference,
        array().cast("array<struct<digest: bigint, sign: bigint>>"),
        lit(False),
    )
    return aggregate(
        sequence(lit(1), lit(_PEELING_STEPS)), initial_state, peel, build_result
    )


def compare_versions(
    df: DataFrame, old: ColumnLike, new: ColumnLike, width: int = SKETCH_WIDTH
) -> DataFrame:
    """Add columns describing the paragraph-level difference between each row's `old` and `new` text.

    Adds `old_fingerprint` and `new_fingerprint`; the paragraph digests `removed` and `added`, in ascending order;
    the `sketch_width` at which peeling succeeded; and `likeness`, the Jaccard similarity of the two paragraph sets.
    Null text counts as empty, and two empty texts have a `likeness` of 1. Rows are processed independently, so
    duplicates get the same result, and empty input returns no rows. Texts are not truncated, and take O(n log n)
    time for n paragraphs. Existing columns are preserved unless they share a name with an added column.
    """
    widths = [width]
    while widths[-1] < _MAX_WIDTH:
        widths.append(widths[-1] * _GROWTH_FACTOR)

    def compare_digests(versions: Column) -> Column:
        def build_sketches(sketch_width: Column) -> Column:
            return transform(
                versions, lambda digests: build_sketch(digests, sketch_width)
            )

        def decode_with_retries(initial_sketches: Column) -> Column:
            def try_decode(previous_attempt: Column, sketch_width: Column) -> Column:
                sketches = when(sketch_width == width, initial_sketches).otherwise(
                    build_sketches(sketch_width)
                )
                decoded = let(
                    sketches,
                    lambda pair: decode_sketch(
                        subtract(pair[0], pair[1]), sketch_width
                    ),
                )
                attempt = struct(decoded.alias("peeled"), sketch_width.alias("size"))
                return when(
                    previous_attempt["peeled"]["complete"], previous_attempt
                ).otherwise(attempt)

            def build_result(last_attempt: Column) -> Column:
                removed = last_attempt["peeled"]["removed"]
                added = last_attempt["peeled"]["added"]
                similarity = try_divide(
                    size(versions[0]) - size(removed), size(versions[0]) + size(added)
                )
                return struct(
                    encode(initial_sketches[0]).alias("old_fingerprint"),
                    encode(initial_sketches[1]).alias("new_fingerprint"),
                    removed.alias("removed"),
                    added.alias("added"),
                    last_attempt["size"].alias("sketch_width"),
                    coalesce(similarity, lit(1.0)).alias("likeness"),
                )

            initial_state = lit(None).cast(
                "struct<peeled: struct<removed: array<bigint>, added: array<bigint>, complete: boolean>, size: bigint>"
            )
            return aggregate(
                lit(widths).cast("array<bigint>"),
                initial_state,
                try_decode,
                build_result,
            )

        return let(build_sketches(lit(width)), decode_with_retries)

    comparison = let(
        array(paragraph_digests(old), paragraph_digests(new)), compare_digests
    )
    fields = (
        "old_fingerprint",
        "new_fingerprint",
        "removed",
        "added",
        "sketch_width",
        "likeness",
    )
    return with_struct_fields(df, comparison, *fields)


def _item(digest: Column, sign: Column) -> Column:
    return struct(digest.alias("digest"), sign.cast("bigint").alias("sign"))


def _cell(*values: Column) -> Column:
    return struct(
        *(value.alias(field) for field, value in zip(_CELL_FIELDS, values, strict=True))
    )


def _checksum(digest: Column) -> Column:
    return xxhash64(lit(_NUM_HASHES), digest)


def _entries(items: Column, width: Column) -> Column:
    """Map each signed digest to one cell per hash function. Each hash function has its own range of slots."""

    def to_cells(item: Column) -> Column:
        digest = item["digest"]
        slots = (
            width * i + pmod(xxhash64(lit(i), digest), width)
            for i in range(_NUM_HASHES)
        )
        return array(
            *(_cell(slot, item["sign"], digest, _checksum(digest)) for slot in slots)
        )

    return flatten(transform(items, to_cells))


def _negate_cells(cells: Column) -> Column:
    return transform(
        cells,
        lambda cell: _cell(
            cell["slot"], -cell["count"], cell["digests"], cell["checksums"]
        ),
    )


def _distinct_items(items: Column) -> Column:
    # Deduplicate by sorting, because `array_distinct` would compare every pair of structs.
    def deduplicate(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (i == 0)
            | (item["digest"] != get(sorted_items, i - 1)["digest"]),
        )

    return let(sort_array(items), deduplicate)


def _sum_cells(entries: Column) -> Column:
    """Sum the entries by slot, dropping cells that cancel to zero."""

    def add_entry(acc: Column, entry: Column) -> Column:
        xors = (
            acc[field].bitwiseXOR(entry[field]) for field in ("digests", "checksums")
        )
        return _cell(acc["slot"], acc["count"] + entry["count"], *xors)

    def sum_by_slot(sorted_entries: Column) -> Column:
        def sum_runs(run_starts: Column) -> Column:
            def sum_run(start: Column, run_idx: Column) -> Column:
                end = coalesce(get(run_starts, run_idx + 1), size(sorted_entries))
                return aggregate(
                    F.slice(sorted_entries, start + 2, end - start - 1),
                    get(sorted_entries, start),
                    add_entry,
                )

            return transform(run_starts, sum_run)

        start_markers = transform(
            sorted_entries,
            lambda entry, i: when(
                (i == 0) | (entry["slot"] != get(sorted_entries, i - 1)["slot"]), i
            ),
        )
        return let(array_compact(start_markers), sum_runs)

    def is_occupied(cell: Column) -> Column:
        return (cell["count"] != 0) | (cell["digests"] != 0) | (cell["checksums"] != 0)

    return F.filter(let(sort_array(entries), sum_by_slot), is_occupied)
