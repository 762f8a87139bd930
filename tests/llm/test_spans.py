import itertools
import operator
import random
import re

from pyspark.sql import functions as F

from flaretag.llm import spans
from flaretag.session import create_small_dataframe

SPANS_TYPE = "array<struct<start: int, end: int>>"


def as_spans(pairs):
    return [{"start": start, "end": end} for start, end in pairs]


def test_prefix_scan_computes_cumulative_sums_for_any_length(spark):
    arrays = [list(range(3, 3 + length)) for length in range(35)]
    df = create_small_dataframe(
        spark, [(values,) for values in arrays], "numbers array<int>"
    )
    sums = df.select(spans.prefix_scan(F.col("numbers"), operator.add)).collect()
    assert [row[0] for row in sums] == [
        list(itertools.accumulate(values)) for values in arrays
    ]


def test_match_offsets_are_in_code_points(spark):
    texts = ["", "12", "😀1 é22\n333", "none"]
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    matches_df = df.select(spans.find_matches(F.col("text"), "[0-9]+"))
    expected = [
        [(*match.span(), match[0]) for match in re.finditer("[0-9]+", text)]
        for text in texts
    ]
    assert [list(map(tuple, row[0])) for row in matches_df.collect()] == expected


def test_exclude_overlapping_and_mask_match_brute_force(spark):
    rng = random.Random(1)
    text = "\ufeff😀bcdefghij" * 3
    cases = []
    for _ in range(150):
        boundaries = sorted(rng.sample(range(len(text) + 1), 8))
        candidates = [
            pair for pair in zip(boundaries, boundaries[1:]) if rng.random() < 0.6
        ]
        cases.append(
            (
                candidates,
                [
                    (pos, min(pos + rng.randint(1, 9), len(text)))
                    for pos in rng.choices(range(33), k=3)
                ],
            )
        )
    df = create_small_dataframe(
        spark,
        [tuple(map(as_spans, case)) for case in cases],
        f"own {SPANS_TYPE}, taken {SPANS_TYPE}",
    )
    candidates, mask_spans = F.col("own"), F.col("taken")
    results = df.select(
        spans.exclude_overlapping(candidates, mask_spans),
        spans.mask(F.lit(text), mask_spans, "#"),
    ).collect()
    for (candidates, mask_spans), (non_overlapping, masked_text) in zip(cases, results):
        masked_positions = {
            pos for start, end in mask_spans for pos in range(start, end)
        }
        assert list(map(tuple, non_overlapping)) == [
            span for span in candidates if masked_positions.isdisjoint(range(*span))
        ]
        expected = "".join(
            "#" if pos in masked_positions else character
            for pos, character in enumerate(text)
        )
        assert re.sub("#+", "#", masked_text) == re.sub("#+", "#", expected)
