"""Tests for benchmark decontamination. All questions are synthetic."""

import random

import pytest

from flaretag.llm import queries
from flaretag.llm.benchmark_index import find_unsearchable_items
from flaretag.llm.decontamination import (
    decontaminate,
    find_contamination,
    flag_contamination,
)
from flaretag.session import create_small_dataframe
from tests.llm.plain_matcher import reference_matches
from tests.llm.support import (
    assert_native_plan,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, physical_plan

TEMPLATE = "{} walks {} {} to school and {} walks {} {} to work. How much farther than {} does {} walk to get there?"
QUESTION = TEMPLATE.format("Ann", 3, "km", "Ben", 5, "km", "Ann", "Ben")
SHORT = "Which bird cannot fly at all?"

# Each case is (text, ID of the benchmark item it contains, whether the item is reparameterised).
CASES = [
    (QUESTION, 1, False),
    (f"{generate_text(1, 30_000)} Preface {QUESTION} {generate_text(2)}", 1, False),
    (QUESTION.upper(), 1, False),
    (QUESTION.lower().replace(" ", " ,\n"), 1, False),
    (QUESTION.replace("How much", "How very much"), 1, False),
    (
        TEMPLATE.format(
            "Mei Ling", "1,200.5", "miles", "Zoë", "seven", "miles", "Mei Ling", "Zoë"
        ),
        1,
        True,
    ),
    (TEMPLATE.format("Cem", 4, "km", "Dan", 6, "km", "Eva", "Fay"), None, False),
    (TEMPLATE.format("Cem", 4, "km", "Cem", 6, "km", "Cem", "Cem"), None, False),
    (TEMPLATE.format("Cem", 4, "feet", "Dan", 6, "hours", "Cem", "Dan"), None, False),
    (" ".join(QUESTION.split()[:10]), None, False),
    (f"{generate_text(3)} {SHORT} {generate_text(4)}", 5, False),
    ("Ann Ben, Cem, 1 2 3 4 5 6 7 8 9. yes", None, False),
]
ROWS = [(i, text) for i, (text, _, _) in enumerate(CASES)] + [
    (0, QUESTION),
    (None, QUESTION),
    (907, QUESTION),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (2, QUESTION),
        (1, QUESTION),
        (3, None),
        (4, ""),
        (5, SHORT),
        (6, "yes"),
        (None, "1 2 3 4 5 6 7 8 9"),
    ]
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def assert_cases_are_flagged(flags_df):
    expected = [
        (i, item_id is not None, item_id, reparameterised)
        for i, (_, item_id, reparameterised) in enumerate(CASES)
    ]
    expected += [(doc_id, True, 1, False) for doc_id, _ in ROWS[len(CASES) :]]
    expected += [(doc_id, False, None, False) for doc_id, _ in make_edge_case_rows()]
    assert_same_rows(
        flags_df.select("doc_id", "contaminated", "best_item_id", "reparameterised"),
        expected,
    )


def test_flags_only_matches_with_consistent_parameters(spark, benchmark):
    flags_df = flag_contamination(
        documents(spark, ROWS + make_edge_case_rows()), benchmark
    )
    assert_cases_are_flagged(flags_df)
    assert_native_plan(flags_df)


def test_large_benchmark_produces_same_flags_without_broadcast(
    spark, benchmark, as_if_large
):
    flags_df = flag_contamination(
        documents(spark, ROWS + make_edge_case_rows()), benchmark
    )
    assert "Broadcast" not in physical_plan(flags_df)
    assert_cases_are_flagged(flags_df)


@pytest.mark.parametrize("is_large", [False, True])
def test_matches_items_with_many_numbers_units_or_names(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    items = [
        "Find the mean of the numbers 12, 15, 18, 22, 27, 31, 36 and 40.",
        "What is 15% of 240 dollars plus 30% of 80 dollars?",
        "Sort these from least to greatest: 91, 17, 45, 62, 38, 74, 29, 53, 86, 10",
        "Rank Oslo, Lima, Quito and Cape Town",
        "(317 + 48) * 12 - 905 / 5 = ?",
        "Name The Longest River In Peru",
    ]
    cases = [
        (f"Preface {item} Next {generate_text(i)}", i, False)
        for i, item in enumerate(items[:-1])
    ]
    cases += [
        (convert_case(item), i, False)
        for i, item in enumerate(items)
        for convert_case in (str, str.lower, str.upper)
    ]
    cases += [
        ("Find the mean of the numbers 3, 5, 8, 13, 21, 34, 55 and 89.", 0, True),
        ("What is 20% of 300 euros plus 5% of 60 euros?", 1, True),
        ("Sort these from least to greatest: 9, 1, 4, 6, 3, 7, 2, 5, 8, 0", 2, True),
        ("What is 20% of 300 euros plus 5 km of 60 hours?", None, False),
        ("Find the mean of the numbers 12, 15, 18", None, False),
        ("12, 15, 18, 22, 27, 31, 36 and 40", None, False),
        ("Meet Ann, Ben, Cem and Dan", None, False),
        ("Rank Oslo, Lima, Quito and Cape Coast", None, False),
        ("(1 + 2) * 3 - 4 / 5 = ?", None, False),
        ("a trip to Peru", None, False),
    ]
    docs_df = documents(spark, [(i, text) for i, (text, _, _) in enumerate(cases)])
    flags_df = flag_contamination(
        docs_df,
        create_small_dataframe(
            spark, list(enumerate(items)), "item_id bigint, text string"
        ),
    )
    rows = sorted(flags_df.collect())
    assert [
        (cases[row.doc_id][0], row.best_item_id, row.reparameterised) for row in rows
    ] == cases
    assert all(
        row.coverage == 1
        for row in rows
        if row.contaminated and not row.reparameterised
    )
    assert_native_plan(flags_df)


def test_prefilters_windows_before_joining_large_benchmark(
    spark, benchmark, as_if_large
):
    rows = [
        (i, f"{generate_text(i, 500)} {SHORT if i % 3 == 0 else ''}") for i in range(90)
    ]
    flags_df = flag_contamination(documents(spark, rows), benchmark)
    assert_same_rows(
        flags_df.select("doc_id", "contaminated"), [(i, i % 3 == 0) for i in range(90)]
    )
    assert 30 <= spark.read.parquet(*flags_df.inputFiles()).count() < 100


def collect_matches(spark, items, texts):
    benchmark_df = create_small_dataframe(
        spark, list(enumerate(items)), "item_id bigint, text string"
    )
    matches_df = find_contamination(
        documents(spark, list(enumerate(texts))), benchmark_df
    )
    return sorted(
        map(
            tuple,
            matches_df.select(
                "doc.doc_id", "item_id", "coverage", "reparameterised"
            ).collect(),
        )
    )


def test_matches_short_cjk_and_capitalised_items_without_false_positives(spark):
    cases = {
        "中国最长的河流是哪一条？": (
            ["请回答：中国最长的河流是哪一条？谢谢"],
            ["中国最长的铁路是哪一条？"],
        ),
        "Define photosynthesis briefly.": (
            ["Now define photosynthesis briefly, please"],
            ["Define osmosis briefly."],
        ),
        "Explain electroencephalography": (
            ["Task: explain electroencephalography now"],
            [],
        ),
        "Name The Longest River In Peru": (
            ["Quiz Name The Longest River In Peru Answer below"],
            [],
        ),
        "What is the capital of France?": (
            ["So: What is the capital of Chad?"],
            ["Money is the capital of Business."],
        ),
        "Rome is the capital of Italy.": (["ROME IS THE CAPITAL OF ITALY"], []),
        "yes": (["Yes!"], ["yes and no", "oh yes"]),
        "为什么": (["为什么？"], ["他为什么不来"]),
        "1 2 3 4": (["1 2 3 4"], ["pages 1 2 3 4 5"]),
    }
    texts = [
        text for contaminated, clean in cases.values() for text in contaminated + clean
    ]
    expected = [
        (texts.index(text), i)
        for i, (contaminated, _) in enumerate(cases.values())
        for text in contaminated
    ]
    assert [match[:2] for match in collect_matches(spark, cases, texts)] == expected


def test_ignores_shared_preamble_and_deduplicates_template_matches(spark):
    preamble = "Read the following question with great care and then give the single best answer below."
    template = (
        "Ann buys {} red pens and then sells {} of them to a friend. How many are left?"
    )
    items = [f"{preamble} {generate_text(i, 60)}" for i in range(300)] + [
        template.format(i + 50, i) for i in range(40)
    ]
    clean = [f"{preamble} {generate_text(1000 + i, 60)}" for i in range(200)]
    contaminated = [items[7], generate_text(8, 60), items[305], template.format(9, 4)]
    matches = collect_matches(spark, items, contaminated + clean)
    assert [(*match[:2], match[3]) for match in matches] == [
        (0, 7, 0),
        (1, 8, 0),
        (2, 300, 1),
        (2, 305, 0),
        (3, 300, 1),
    ]


def test_distinguishes_number_lists_by_length(spark, as_if_large):
    items = [
        f"add up all these values {' '.join(['7'] * count)} and report the total"
        for count in range(1, 41)
    ]
    texts = [generate_text(1, 2000), items[20].replace("7", "9")]
    assert [
        (*match[:2], match[3]) for match in collect_matches(spark, items, texts)
    ] == [(1, 20, True)]


def test_matches_agree_with_reference_on_fuzzed_questions(spark):
    rng = random.Random(0)
    parameter_groups = [
        ["Ann", "Bo Li", "Cem", "Dan"],
        ["3", "4.5", "twelve", "Seven"],
        ["km", "hours", "%"],
    ]
    words = [
        *sum(parameter_groups, []),
        *"the of What If is walks buys red pens far home 河 流 ? , OK".split(),
    ]

    def sample_words(min_words, max_words):
        return rng.choices(words, k=rng.randint(min_words, max_words))

    def mutate_item(item):
        substitutions = {
            old: new
            for group in parameter_groups
            for old, new in zip(group, rng.sample(group, len(group)))
        }
        substitution_rate = rng.choice([0, 0.8, 1])
        mutated = [
            substitutions.get(word, word) if rng.random() < substitution_rate else word
            for word in item
        ]
        drop_start = rng.randrange(len(mutated) * 3)
        text = " ".join(
            [
                *sample_words(0, 4),
                *mutated[:drop_start],
                *mutated[drop_start + rng.randint(1, 3) :],
                *sample_words(0, 4),
            ]
        )
        return rng.choice([str, str, str.lower, str.upper])(text)

    preamble = sample_words(10, 10)
    items = [preamble * (i % 5 == 0) + sample_words(1, 24) for i in range(60)]
    items += [mutate_item(items[5]).split() for _ in range(8)]
    texts, items = [mutate_item(rng.choice(items)) for _ in range(300)], list(
        map(" ".join, items)
    )
    expected = reference_matches(items, texts)
    assert (
        40 < sum(match[3] for match in expected)
        and len({match[0] for match in expected}) < 270
    )
    assert_same_rows(collect_matches(spark, items, texts), expected)


def test_reports_items_without_tokens(spark, benchmark, caplog):
    assert_same_rows(find_unsearchable_items(benchmark), [(3, None), (4, "")])
    find_contamination(documents(spark, []), benchmark)
    assert "2 benchmark items" in caplog.text


def test_drops_only_contaminated_rows(spark, benchmark):
    clean_rows = [
        (i, text) for i, (text, item_id, _) in enumerate(CASES) if item_id is None
    ] + make_edge_case_rows()
    assert_same_rows(
        decontaminate(documents(spark, ROWS + make_edge_case_rows()), benchmark),
        documents(spark, clean_rows),
    )


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).count() == 0
    assert decontaminate(documents(spark, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        text
        for _, text in read_stored_rows(sample_dir, "benchmark", ("item_id", "text"))
    ]
    expected_ids = {
        doc_id
        for doc_id, text in read_stored_rows(sample_dir)
        if any(item in text for item in items)
    }
    flagged_rows = (
        queries.benchmark_contamination(spark, sample_dir)
        .where("contaminated")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in flagged_rows} == expected_ids
