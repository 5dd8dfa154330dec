import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cleanmart.llm import decontamination, jobs
from cleanmart.llm.decontamination import GAP, MATCH, MISMATCH, align, find_leaks
from cleanmart.sources.inputs import read_inputs
from tests.llm.support import collect_by_id, make_documents, replace_words, random_text
from tests.support import frame

BENCHMARK_ITEMS = [
    random_text(seed, size) for seed, size in enumerate([40, 16, 5, 400])
]
SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def make_benchmark(spark, texts):
    return frame(spark, "item_id long, text string", enumerate(texts))


@pytest.fixture(params=[1 << 20, 1000], ids=["one block", "several blocks"])
def any_blocks(request, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", request.param)


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_naive_smith_waterman(passage, item):
    score_matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal_score = score_matrix[row, column] + (
            MATCH if item[row] == passage[column] else MISMATCH
        )
        gap_score = (
            max(score_matrix[row, column + 1], score_matrix[row + 1, column]) + GAP
        )
        score_matrix[row + 1, column + 1] = max(0, diagonal_score, gap_score)
    score, passage_end, item_end = align(np.array(passage), np.array(item))
    assert score == score_matrix.max() == score_matrix[item_end, passage_end]


def test_detects_edited_copies_and_ignores_incidental_overlap(spark, any_blocks):
    words = BENCHMARK_ITEMS[0].split()
    expected_by_passage = {
        BENCHMARK_ITEMS[0]: [0],
        "“" + BENCHMARK_ITEMS[0].upper().replace(" ", ",\n\u00a0") + "”": [0],
        replace_words(BENCHMARK_ITEMS[0], range(0, 40, 4)): [0],
        " ".join(word for i, word in enumerate(words) if i % 5): [0],
        " ".join(word if i % 4 else f"{word} well" for i, word in enumerate(words)): [
            0
        ],
        " ".join(words[20:] + words[:20]): [0],
        f"{replace_words(BENCHMARK_ITEMS[1], [4, 9, 13])} {BENCHMARK_ITEMS[2]}": [2, 1],
        " ".join(BENCHMARK_ITEMS[3].split()[200:215]): [3],
        " ".join(words[:7]): [],
        " ".join(reversed(words)): [],
        replace_words(BENCHMARK_ITEMS[2], [4]): [],
    }
    texts = [
        f"{random_text(50 + n, 300)} {passage} {random_text(80 + n, 300)}"
        for n, passage in enumerate(expected_by_passage)
    ]
    benchmark_df = make_benchmark(spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0]])
    leaks = collect_by_id(
        find_leaks(make_documents(spark, texts), benchmark_df), "leaks"
    )
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == list(
        expected_by_passage.values()
    )
    assert leaks[0] == leaks[1] == [(1.0, 0, 300, 340)]


def test_detects_item_leaked_in_many_documents(spark):
    leaks = collect_by_id(
        find_leaks(
            make_documents(spark, [BENCHMARK_ITEMS[1]] * 2000),
            make_benchmark(spark, BENCHMARK_ITEMS),
        ),
        "leaks",
    )
    assert leaks == [[(1.0, 1, 0, 16)]] * 2000


@pytest.mark.parametrize(("changed", "score"), [([], 0.5), ([6, 13], 0.425)])
def test_detects_excerpt_leaked_in_many_documents(spark, changed, score):
    excerpt = replace_words(" ".join(BENCHMARK_ITEMS[0].split()[:20]), changed)
    texts = [
        f"{random_text(1000 + n, 40)} {'' if n % 3 else excerpt}" for n in range(900)
    ]
    leaks = collect_by_id(
        find_leaks(
            make_documents(spark, texts), make_benchmark(spark, BENCHMARK_ITEMS)
        ),
        "leaks",
    )
    assert sum(map(bool, leaks)) == 300
    assert leaks == [[(score, 0, 40, 60)], [], []] * 300


def test_ignores_instruction_shared_by_many_items(spark, any_blocks):
    instruction = random_text(99, 15)
    items = [f"{instruction} {random_text(seed, 20)}" for seed in range(30)]
    docs = make_documents(spark, [instruction, items[7]])
    leaks = collect_by_id(find_leaks(docs, make_benchmark(spark, items)), "leaks")
    assert leaks == [[], [(1.0, 7, 0, 35)]]


@pytest.mark.parametrize("n_items", [8, 9, 40])
def test_detects_passage_or_problem_shared_by_many_items(spark, n_items):
    passage = random_text(100, 120)
    problem = random_text(101, 59)
    edit_positions = [10, 30, 50]
    questions = [f"{passage} {random_text(200 + n, 15)}" for n in range(n_items)]
    variants = [replace_words(problem, edit_positions, n) for n in range(n_items)]
    texts = [
        passage,
        " ".join(passage.split()[40:60]),
        replace_words(problem, edit_positions, "other"),
    ]
    benchmark_df = make_benchmark(spark, questions + variants)
    leaks = collect_by_id(
        find_leaks(make_documents(spark, texts), benchmark_df), "leaks"
    )
    assert [len(doc_leaks) for doc_leaks in leaks] == [n_items] * 3
    assert set(leaks[0]) == {(0.8889, n, 0, 120) for n in range(n_items)}
    assert set(leaks[2]) == {(0.9237, n_items + n, 0, 59) for n in range(n_items)}


def test_shared_text_is_scored_per_item_and_does_not_mask_adjacent_leaks(spark):
    shared_prefix = random_text(99, 30)
    items = [
        f"{shared_prefix} {random_text(seed, size)}"
        for seed, size in enumerate([100] * 10 + [5])
    ]
    excerpt = " ".join(items[3].split()[60:74])
    texts = [
        shared_prefix,
        f"{excerpt} {shared_prefix}",
        replace_words(items[4], range(30, 130, 3)),
    ]
    leaks = collect_by_id(
        find_leaks(make_documents(spark, texts), make_benchmark(spark, items)), "leaks"
    )
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [
        [10],
        [10, 3],
        [10, 4],
    ]


@pytest.mark.parametrize("items", [[], [None, "", "two words"]])
def test_reports_no_leaks_without_usable_benchmark_items(spark, items):
    docs = make_documents(spark, [None, "", "two words", BENCHMARK_ITEMS[0]])
    assert (
        collect_by_id(find_leaks(docs, make_benchmark(spark, items)), "leaks")
        == [[]] * 4
    )


def test_job_flags_documents_containing_benchmark_items(spark, sample_data):
    docs, benchmark_df = read_inputs(spark, sample_data, "documents", "benchmark")
    item_texts = [" ".join(row.text.split()) for row in benchmark_df.collect()]
    texts = [" ".join(text.split()) for text in collect_by_id(docs, "text")]
    expected = [any(item_text in text for item_text in item_texts) for text in texts]
    assert any(expected)
    assert (
        collect_by_id(jobs.find_benchmark_leaks(spark, sample_data), "contaminated")
        == expected
    )
