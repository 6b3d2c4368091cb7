"""Tests for suffix arrays and line deduplication, checked against pure-Python references."""

from __future__ import annotations

import os
from collections import Counter
from random import Random

import pytest

from filingflow.llm.line_dedup import remove_repeated_lines
from filingflow.llm.steps import stored_steps
from filingflow.llm.suffix_array import (
    doubling_depths,
    suffix_array,
    with_common_prefixes,
)
from filingflow.session import configured
from tests.builders import make_df
from tests.comparing import rows
from tests.llm.corpus import collect_multiset, documents


def brute_force(records, min_lines, min_chars):
    seen, results = set(), {}
    for doc_id, text in sorted(set(records), key=lambda record: record[0] or 0):
        lines = (text or "").split("\n")
        non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        removed = set()
        for index, line_no in enumerate(non_blank):
            runs = [non_blank[index : index + min_lines]] * (
                index + min_lines <= len(non_blank)
            )
            runs += [[line_no]] * (min_lines > 1 and len(lines[line_no]) >= min_chars)
            for run in runs:
                content = tuple(lines[n] for n in run)
                removed.update(run if content in seen else ())
                seen.add(content)
        deduped = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = doc_id, deduped if removed else text, len(removed)
    return Counter(results[record] for record in records)


def test_suffix_array_and_lcp_match_brute_force(spark):
    rng = Random(1)
    base = rng.choices(range(2), k=14)
    sequences = [base, base, base[:11] + [2], [0] * 13, [0] * 8, [0, 1] * 6, [1]]
    sequences += [rng.choices(range(3), k=rng.randint(1, 15)) for _ in range(30)]
    suffix_by_pos = {
        100 * n + i: s[i:] for n, s in enumerate(sequences) for i in range(len(s))
    }
    records = [
        (pos, pos + len(suffix), suffix[0]) for pos, suffix in suffix_by_pos.items()
    ]
    symbols_df = make_df(spark, "position bigint, end bigint, symbol bigint", records)
    depths = doubling_depths(15, 1)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, no_coalesce_conf), stored_steps(spark, "test") as store:
        result_df = with_common_prefixes(
            suffix_array(symbols_df, depths, store), depths, store
        )
        _, positions, lcp_lengths = zip(*rows(result_df, "place", "position", "lcp"))
    ordered_suffixes = [suffix_by_pos[position] for position in positions]
    assert ordered_suffixes == sorted(suffix_by_pos.values())
    adjacent_pairs = zip([[], *ordered_suffixes], ordered_suffixes)
    assert list(lcp_lengths) == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


@pytest.mark.parametrize("min_lines", [2, 3])
def test_line_dedup_matches_brute_force_on_random_and_edge_case_rows(spark, min_lines):
    rng = Random(min_lines)
    lines = [*"abcdefghij", "", " \r", "a long line", "another long line"]
    records = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for n in range(1, 70)
    ]
    long_text = "\n".join(f"{n}" for n in range(50_000)) + "\nx\ny\nz"
    records += [
        (None, "x\ny\nz"),
        (70, None),
        (71, ""),
        (72, "q\n" * 7),
        (73, long_text),
    ]
    records += [(74, "twice, as one document")] * 2 + [(75, records[3][1])]
    result_df = remove_repeated_lines(
        documents(spark, records), min_lines, min_chars=10
    )
    assert collect_multiset(
        result_df, "doc_id", "text", "n_lines_removed"
    ) == brute_force(records, min_lines, 10)


def test_reports_each_maximal_run_once(spark):
    records = [(1, "a\nb\nc\nd"), (2, "x\na\n\nb\nc\ny"), (3, "a\nb\nc")]
    result_df = remove_repeated_lines(documents(spark, records))
    assert set(collect_multiset(result_df, "text", "repeated_runs")) == {
        ("a\nb\nc\nd", ()),
        ("x\n\ny", ((1, 3, 3),)),
        ("", ((0, 3, 3),)),
    }


def test_rejects_zero_min_lines(spark):
    with pytest.raises(ValueError, match="min_lines"):
        remove_repeated_lines(documents(spark, []), min_lines=0)
