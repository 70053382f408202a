"""Fingerprint documents as Merkle trees: roots identify equal texts, and subtrees locate edits.

A tree is `struct<root, chars, sections: array<struct<hash, paragraphs: array<struct<hash, line,
chars>>>>>`. Each line is a paragraph; `line` is zero-based and `chars` includes the line break. A
section ends after a blank line, or after one line in eight selected by hash. Section boundaries
are therefore content-defined, and an insertion leaves subsequent sections unchanged.

These column expressions use only built-in functions, so they work row by row on any table without
a shuffle. They run in O(n log n) in the number of lines. Null text is treated as an empty string.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowrelay.llm.documents import indices, let

# A hex hash that sorts below this value (one in eight) ends a section.
_SECTION_END = "2"


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text. Its `root` is the text's 64-digit hex fingerprint."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(
        F.split(text, "\n"),
        lambda line, line_number: F.struct(
            _hash("paragraph", line).alias("hash"),
            line_number.alias("line"),
            (F.length(line) + 1).alias("chars"),
        ),
    )

    def build_sections(leaves: Column) -> Column:
        def is_section_start(index: Column) -> Column:
            previous = F.get(leaves, index - 1)
            return (
                (index == 0)
                | (previous["chars"] == 1)
                | (previous["hash"] < _SECTION_END)
            )

        return F.transform(
            _split_array(leaves, is_section_start),
            lambda chunk: F.struct(
                _parent_hash("section", chunk).alias("hash"), chunk.alias("paragraphs")
            ),
        )

    return let(
        let(paragraphs, build_sections),
        lambda sections: F.struct(
            _parent_hash("document", sections).alias("root"),
            (F.length(text) + 1).cast("long").alias("chars"),
            sections.alias("sections"),
        ),
    )


def find_changed_paragraphs(tree: Column, other: Column) -> Column:
    """Return paragraphs of `tree` missing from `other` in line order, or null if either is null.

    Only unmatched sections are compared at paragraph level. Duplicate paragraphs are matched one
    to one, and a paragraph that has only moved does not count as changed.
    """

    def get_candidates(left: Column, right: Column) -> Column:
        return F.flatten(
            _unmatched_nodes(left["sections"], right["sections"])["paragraphs"]
        )

    def diff_trees(left: Column, right: Column) -> Column:
        unmatched = _unmatched_nodes(
            get_candidates(left, right), get_candidates(right, left)
        )
        roots_match = left["root"] == right["root"]
        return F.when(roots_match, F.array()).when(~roots_match, unmatched)

    return let(tree, lambda left: let(other, lambda right: diff_trees(left, right)))


def likeness(tree: Column, other: Column) -> Column:
    """Return the fraction of both texts' characters in shared paragraphs (symmetric, 0 to 1)."""
    changed_chars = F.aggregate(
        find_changed_paragraphs(tree, other)["chars"], F.lit(0), lambda acc, x: acc + x
    )
    return 2 * (tree["chars"] - changed_chars) / (tree["chars"] + other["chars"])


def _hash(level: str, content: Column) -> Column:
    """Hash `content` with a level prefix, so that leaf text cannot collide with an inner node."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _parent_hash(level: str, children: Column) -> Column:
    return _hash(level, F.array_join(children["hash"], ""))


def _split_array(items: Column, is_boundary: Callable[[Column], Column]) -> Column:
    """Split an array before each index where `is_boundary` is true."""

    def slice_chunk(start: Column, next_start: Column) -> Column:
        return F.slice(items, start + 1, F.coalesce(next_start, F.size(items)) - start)

    return let(
        F.filter(indices(F.size(items)), is_boundary),
        lambda starts: F.transform(
            starts, lambda start, i: slice_chunk(start, F.get(starts, i + 1))
        ),
    )


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the multiset difference `nodes` - `other_nodes`, matched by sorting both on hash."""

    def make_entry(node: Column, index: Column) -> Column:
        return F.struct(node["hash"].alias("hash"), index.alias("at"))

    def find_unmatched_in_group(group: Column) -> Column:
        other_count = F.size(F.filter(group, lambda entry: entry["at"] < 0))
        return F.slice(group["at"], 2 * other_count + 1, F.size(group))

    def find_unmatched_indices(sorted_entries: Column) -> Column:
        def is_group_start(index: Column) -> Column:
            return ~sorted_entries[index]["hash"].eqNullSafe(
                F.get(sorted_entries, index - 1)["hash"]
            )

        return F.sort_array(
            F.flatten(
                F.transform(
                    _split_array(sorted_entries, is_group_start),
                    find_unmatched_in_group,
                )
            )
        )

    def select_unmatched(source_nodes: Column) -> Column:
        entries = F.concat(
            F.transform(source_nodes, make_entry),
            F.transform(other_nodes, lambda n: make_entry(n, F.lit(-1))),
        )
        return F.transform(
            let(F.sort_array(entries), find_unmatched_indices),
            lambda index: source_nodes[index],
        )

    return let(nodes, select_unmatched)
