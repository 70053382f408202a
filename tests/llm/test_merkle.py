import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowrelay.llm.merkle import find_changed_paragraphs, likeness, build_merkle_tree
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, get_query_plan


def digest(level: str, content: str) -> str:
    return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()


def reference_root_hash(text: str) -> str:
    sections = [""]
    for line in text.split("\n"):
        sections[-1] += digest("paragraph", line)
        if not line or digest("paragraph", line) < "2":
            sections.append("")
    return digest(
        "document", "".join(digest("section", leaves) for leaves in sections if leaves)
    )


def compare_trees(spark, pairs):
    trees_df = make_documents_df(spark, pairs, "one string, two string").withColumns(
        {
            "tree": build_merkle_tree(F.col("one")),
            "other": build_merkle_tree(F.col("two")),
        }
    )
    left_tree = F.col("tree")
    right_tree = F.col("other")
    changed_lines = find_changed_paragraphs(left_tree, right_tree)["line"]
    return trees_df.withColumns(
        {"likeness": likeness(left_tree, right_tree), "changed": changed_lines}
    )


def test_root_hash_and_similarity_match_reference(spark, capsys):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "\n", "a\nb", "b\na", "\n".join(map(str, range(20_000)))]
    texts += ["".join(rng.choices("ab\n", k=40)) for _ in range(60)]
    pairs_df = compare_trees(spark, [*zip(texts, texts), *zip(texts, texts[1:])])
    for row in pairs_df.select(
        "one", "two", "tree.root", "likeness", "changed"
    ).collect():
        left, right = row.one or "", row.two or ""
        left_lines, right_lines = Counter(left.split("\n")), Counter(right.split("\n"))
        shared_chars = sum(
            len(line) + 1 for line in (left_lines & right_lines).elements()
        )
        assert row.root == reference_root_hash(left)
        assert row.likeness == pytest.approx(
            2 * shared_chars / (len(left) + len(right) + 2)
        )
        assert (
            Counter(map(left.split("\n").__getitem__, row.changed))
            == left_lines - right_lines
        )
    assert not re.search("Python|Arrow|Exchange", get_query_plan(pairs_df, capsys))


def test_edits_are_detected_and_change_only_nearby_section_hashes(spark):
    lines = [f"line {n}" for n in range(400)]
    edited_lines = ["inserted", *lines[:250], "replaced", *lines[251:]]
    row = compare_trees(spark, [("\n".join(edited_lines), "\n".join(lines))]).first()
    new_hashes, old_hashes = (
        {section.hash for section in tree.sections} for tree in (row.tree, row.other)
    )
    assert row.changed == [0, 251] and row.tree.root != row.other.root
    assert len(new_hashes) > 30 and len(new_hashes - old_hashes) <= 4
