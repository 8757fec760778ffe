"""Tests for detecting benchmark contamination in documents. The questions are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from polewright.llm import queries
from polewright.llm.benchmark_index import BenchmarkIndex, MatchConfig
from polewright.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
    proposals,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    NO_BROADCAST_CONF,
    assert_native_plan,
    make_documents,
    generate_text,
    get_shuffle_metrics,
    stored,
    written_tables,
)
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_dataframe,
    session_conf,
)

ITEM_SCHEMA = "item_id bigint, text string"
TEMPLATE = (
    "{} walks {} {} to the market and meets {} at the old gate. Then {} turns back, so how many {} has {} "
    "still to walk before reaching home?"
)
QUESTION = TEMPLATE.format("Alice", 12, "miles", "Bob", "Alice", "miles", "Bob")
QUESTION_VARIANT = TEMPLATE.format("Zoë", "3.5", "km", "Ravi", "Zoë", "km", "Ravi")

# (text, expected) pairs: True for a reparameterised copy of the question, False for a literal copy, None for no match.
CASES = [
    (QUESTION, False),
    (QUESTION.upper(), False),
    (QUESTION.lower().replace(" ", " -\n"), False),
    (QUESTION.replace("old gate", "old and very rusty gate"), False),
    (" ".join(QUESTION.split()[5:18]), False),
    (" ".join(QUESTION.split()[5:17]), None),
    (QUESTION_VARIANT, True),
    (TEMPLATE.format("Bob", "seven", "miles", "Alice", "Bob", "miles", "Alice"), True),
    (TEMPLATE.format("Zoë", 3, "km", "Ravi", "Omar", "km", "Ravi"), None),
    (TEMPLATE.format("Zoë", 3, "km", "Zoë", "Zoë", "km", "Zoë"), None),
    (TEMPLATE.format("Zoë", 3, "km", "Ravi", "Zoë", "liters", "Ravi"), None),
    (TEMPLATE.format(1, "Zoë", "Ravi", 2, 1, "Ravi", 2), None),
    (" ".join(reversed(QUESTION.split())), None),
]


def find_matching_items(spark, items, texts):
    flags = flag_contaminated(
        make_documents(spark, texts),
        make_dataframe(spark, list(enumerate(items)), ITEM_SCHEMA),
    )
    return [row.item_ids for row in flags.orderBy("doc_id").collect()]


def reference_matches(items, texts):
    """Match every item at every offset of every text. Supports words, capitalised names, numbers and the units km and kg."""

    def build_views(text):
        tokens = text.split()
        masked = [
            (
                "#"
                if t.isdigit()
                else "$" if t in ("km", "kg") else "@" if t.istitle() else t
            )
            for t in tokens
        ]
        return tuple(map(str.lower, tokens)), tuple(masked)

    def get_windows(view):
        return [view[start : start + 8] for start in range(max(1, len(view) - 7))]

    def count_slots(tokens):
        return sum(token in "#$@" for token in tokens)

    patterns = {}
    for item_id, (words, template) in enumerate(map(build_views, items)):
        patterns.setdefault((0, words, ()), item_id)
        if 0 < count_slots(template) <= len(words) - 6:
            variable_keys = [
                words[p : p + 1 + (kind == "#")] if kind in "#$@" else p
                for p, kind in enumerate(template)
            ]
            patterns.setdefault(
                (1, template, tuple(map(variable_keys.index, variable_keys))), item_id
            )
    window_counts = Counter(
        (kind, window)
        for kind, view in {key[:2] for key in patterns}
        for window in get_windows(view)
    )

    def get_distinctive_positions(kind, view):
        is_common = [
            window_counts[kind, window] > 8 or 2 * count_slots(window) > len(window) + 2
            for window in get_windows(view)
        ]
        return {
            p for p in range(len(view)) if not any(is_common[max(0, p - 7) : p + 1])
        }

    matches = set()
    for (kind, view, binding), item_id in patterns.items():
        width, distinctive = min(8, len(view)), get_distinctive_positions(
            kind, view
        ) & get_distinctive_positions(0, build_views(items[item_id])[0])
        for doc_id, doc_views in enumerate(map(build_views, texts)):
            starts_by_offset, matched, is_full_match = defaultdict(set), set(), False
            for start, window in enumerate(get_windows(view)):
                for doc_pos in range(len(doc_views[kind])):
                    if doc_views[kind][doc_pos : doc_pos + width] == window:
                        starts_by_offset[doc_pos - start].add(start)
            for offset, starts in starts_by_offset.items():
                covered = {start + p for start in starts for p in range(width)}
                aligned_words = {
                    doc_pos - offset: word for doc_pos, word in enumerate(doc_views[0])
                }
                slot_values = {
                    (view[p], binding[p], aligned_words[p])
                    for p in covered
                    if view[p] in "$@"
                }
                names = [word for slot, _, word in slot_values if slot == "@"]
                if len(slot_values) > len(
                    {variable for _, variable, _ in slot_values}
                ) or len(names) > len(set(names)):
                    continue
                is_full_match |= len(covered) == len(view)
                if covered & distinctive:
                    first_values = {
                        p: aligned_words.get(binding[p], "")
                        for p in covered
                        if view[p] == "#"
                    }
                    matched |= covered - {
                        p
                        for p, first in first_values.items()
                        if first.isdigit() and first != aligned_words[p]
                    }
            meets_threshold = len(matched) >= min(13, 0.7 * len(view)) and len(
                matched & distinctive
            ) >= min(5, 0.7 * len(distinctive))
            if (
                is_full_match
                or meets_threshold
                and (
                    not kind
                    or len(matched) - count_slots(view[p] for p in matched) >= 6
                )
            ):
                matches.add((doc_id, item_id))
    return sorted(matches)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_finds_literal_and_consistently_reparameterised_copies(spark, broadcast_bytes):
    documents = make_documents(
        spark,
        [
            f"{generate_text(n, 30)} {text} {generate_text(-n, 30)}"
            for n, (text, _) in enumerate(CASES)
        ],
    )
    items = make_dataframe(spark, [(7, QUESTION)], ITEM_SCHEMA)
    config = MatchConfig(broadcast_bytes=broadcast_bytes)
    with session_conf(spark, NO_BROADCAST_CONF):
        matches = find_benchmark_matches(documents, items, config)
        plan = get_final_plan(proposals(documents, BenchmarkIndex.of(items, config)))
        assert (
            "Inner" in re.findall(r"BroadcastHashJoin .*, (\w+), Build", plan)
        ) == bool(broadcast_bytes)
    expected = [
        (doc_id, 7, reparameterised)
        for doc_id, (_, reparameterised) in enumerate(CASES)
        if reparameterised is not None
    ]
    assert_rows_equal(matches.select("doc_id", "item_id", "reparameterised"), expected)


def test_matches_brute_force_reference_on_randomly_mutated_items(spark):
    rng = random.Random(0)
    slot_values = [["Ann", "Bob", "Cy", "Di"], ["km", "kg"], ["1", "2", "3"]]

    def generate_phrase(length):
        return [
            rng.choice(
                rng.choice([*slot_values, *[["ba", "de", "fi", "go", "ku"]] * 6])
            )
            for _ in range(length)
        ]

    def mutate(tokens):
        substitutions = {
            old: new
            for values in slot_values
            for old, new in zip(values, rng.sample(values, len(values)))
        }
        tokens = (
            [substitutions.get(token, token) for token in tokens]
            if rng.random() < 0.6
            else list(tokens)
        )
        for _ in range(rng.choice([0, 0, 1, 2])):
            pos = rng.randrange(len(tokens))
            replacements = [
                [rng.choice(values)] for values in slot_values if tokens[pos] in values
            ]
            tokens[pos : pos + 1] = (
                replacements[0] if replacements else generate_phrase(rng.randrange(3))
            )
        return tokens[rng.choice([0, 0, 3, 9]) : len(tokens) - rng.choice([0, 0, 2, 6])]

    prefixes = [generate_phrase(12) for _ in range(3)]
    items = [
        rng.choice([[], [], *prefixes]) + generate_phrase(rng.choice([4, 7, 12, 25]))
        for _ in range(60)
    ]
    items += [left + right for left in prefixes for right in prefixes] + [
        mutate(item * 2) + generate_phrase(4) for item in items[:10]
    ]
    texts = [
        generate_phrase(rng.randrange(9))
        + mutate(rng.choice(items))
        + generate_phrase(rng.randrange(9))
        for _ in range(400)
    ]
    items, texts = (
        [" ".join(tokens) for tokens in rows] for rows in (items + items[:3], texts)
    )

    expected = reference_matches(items, texts)
    assert 100 < len(dict(expected)) < 300
    matches = find_benchmark_matches(
        make_documents(spark, texts),
        make_dataframe(spark, list(enumerate(items)), ITEM_SCHEMA),
    )
    assert_rows_equal(matches.select("doc_id", "item_id"), expected)


@pytest.mark.parametrize("count", [3, 100])
def test_shared_instruction_alone_does_not_match(spark, count):
    instruction = "Answer the following question with care and then explain each step of your reasoning in plain words:"
    items = [f"{instruction} {generate_text(n, 6 + n % 9)}" for n in range(count)]
    clean_texts = [
        f"{instruction} {generate_text(n, 2)} {generate_text(-n - 1_000, 30)}"
        for n in range(count)
    ]
    assert find_matching_items(spark, items, clean_texts + items) == [[]] * count + [
        [n] for n in range(count)
    ]


def test_shared_instruction_alone_does_not_match_when_items_differ_only_in_slots(spark):
    instruction = "Solve this problem with care. Give one answer in English and then explain each step in plain words:"
    question = "A box holds {} red pens and {} blue pens. How many pens are in the box?"
    items = [f"{instruction} {question.format(n, n + 7)}" for n in range(100)]
    texts = [
        f"{instruction} {generate_text(1, 30)}",
        question.format(500, 3),
        items[40],
    ]
    assert find_matching_items(spark, items, texts) == [[], [0], [0, 40]]


def test_shuffle_stays_linear_when_all_items_and_documents_share_a_phrase(spark):
    count, phrase = 1_000, generate_text("phrase", 11)
    items = [
        (n, f"{generate_text(n, 10)} {phrase} {generate_text(n + count, 10)}")
        for n in range(count)
    ]
    texts = [
        f"{generate_text(n + 2 * count, 5)} {phrase} {generate_text(n + 3 * count, 5)}"
        for n in range(count)
    ]
    with written_tables() as tables:
        matches = find_benchmark_matches(
            make_documents(spark, [*texts, items[77][1]]),
            make_dataframe(spark, items, ITEM_SCHEMA),
        )
    assert_rows_equal(matches.select("doc_id", "item_id"), [(count, 77)])
    assert (
        max(
            num_rows
            for table in (*tables[-2:], matches)
            for num_rows, _ in get_shuffle_metrics(table)
        )
        < 8 * count
    )


def test_items_sharing_a_template_yield_one_template_match(spark):
    names = [generate_text(n, 3).replace(" ", "").title() for n in range(300)]
    items = [
        TEMPLATE.format(name, n, "miles", "Bob", name, "miles", "Bob")
        for n, name in enumerate(names)
    ]
    assert find_matching_items(
        spark, items, [QUESTION_VARIANT, items[200], items[200].lower()]
    ) == [[0], [0, 200], [200]]


def test_benchmark_too_large_to_broadcast_shuffles_few_windows(spark):
    documents = make_documents(
        spark, [f"{generate_text(1, 5_000)} {QUESTION}", generate_text(2, 5_000)]
    )
    with session_conf(spark, NO_BROADCAST_CONF):
        index = BenchmarkIndex.of(
            make_dataframe(spark, [(7, QUESTION)], ITEM_SCHEMA),
            MatchConfig(broadcast_bytes=0),
        )
        candidates = proposals(documents, index)
        assert [row.doc_id for row in candidates.collect()] == [0]
    assert 0 < max(get_shuffle_metrics(candidates))[0] < 100


def test_template_requires_literal_words_and_allows_repeated_numbers_to_differ(spark):
    fruit_template = "Mia buys {} apples and {} pears at the market, then gives half of the fruit to her brother. How many stay?"
    coins_template = (
        "Tom has {} coins and Ann has {} coins. How many do they have together?"
    )
    items = [
        "Paris, London and Rome",
        fruit_template.format(3, 3),
        coins_template.format(4, 4),
    ]
    texts = [
        "Yesterday we met John Smith and Mary at the station",
        "We saw Paris, London and Rome.",
        fruit_template.format(5, 8),
        fruit_template.format(5, 5),
        coins_template.format(5, 8),
    ]
    assert find_matching_items(spark, items, texts) == [[], [0], [1], [1], [2]]


def test_matches_scripts_without_spaces(spark):
    chinese = "小明有{}个苹果，他给了小红{}个，又从商店买回来一些，现在一共有十个，请问他买了几个苹果？"
    thai = "แม่ค้าขายมะม่วงไปครึ่งหนึ่งแล้วเหลืออยู่ในตะกร้ากี่ผล"
    texts = [
        f"今天的作业是{chinese.format(7, 2)}请认真完成",
        chinese.format(12, 5),
        f"ก่อน{thai}หลัง",
    ]
    texts += ["他说又从商店买回来一些，现在一共有三箱", thai[:20]]
    assert find_matching_items(spark, [chinese.format(7, 2), thai], texts) == [
        [0],
        [0],
        [1],
        [],
        [],
    ]


def test_very_short_items_match_only_standalone_and_skipped_items_are_reported(
    spark, caplog
):
    items = [
        "the sky",
        "Why? Because.",
        "42",
        "Define photosynthesis briefly",
        "?!",
        None,
        "THE SKY",
    ]
    texts = [
        "look at the sky",
        "Q: The sky\nA: 42",
        "why because",
        "now define photosynthesis briefly ok",
        "?!",
    ]
    assert find_matching_items(spark, items, texts) == [[], [0, 2], [1], [3], []]
    assert "2 benchmark items hold no word" in caplog.text
    report = BenchmarkIndex.of(
        make_dataframe(spark, list(enumerate(items)), ITEM_SCHEMA)
    ).report()
    expected = [
        ("alone", 0),
        ("alone", 1),
        ("alone", 2),
        ("windows", 3),
        ("none", None),
        ("none", None),
        ("alone", 0),
    ]
    assert_rows_equal(
        report.select("item_id", "search", "reported_as"),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_short_items_require_full_match_and_numeric_items_require_literal_match(spark):
    items = [(1, "why is the sky green"), (2, "the sky"), (3, "1 2 3 4 5 6 7 8 9")]
    texts = [
        "So, why is the sky green?",
        "why is the sky blue",
        "9 8 7 6 5 4 3 2 1",
        "1, 2, 3, 4, 5, 6, 7, 8, 9",
    ]
    flags = flag_contaminated(
        make_documents(spark, texts), make_dataframe(spark, items, ITEM_SCHEMA)
    )
    assert_rows_equal(
        flags, [(0, True, [1]), (1, False, []), (2, False, []), (3, True, [3])]
    )


def test_handles_null_duplicate_long_and_empty_input(spark):
    retained = [
        (1, None),
        (2, ""),
        (3, "fine"),
        (3, "fine"),
        (None, QUESTION),
        (4, "1," * 200_000),
    ]
    long_text = f"{generate_text(1, 200_000)} {QUESTION_VARIANT}"
    contaminated = [
        (5, QUESTION),
        (5, QUESTION),
        (6, long_text),
        (7, generate_text(2, 20)),
        (8, QUESTION * 300),
    ]
    extra_columns = {name: F.lit("x") for name in ("item_id", "words", "start", "hash")}
    documents = make_dataframe(
        spark, retained + contaminated, DOCUMENT_SCHEMA
    ).withColumns(extra_columns)
    items = make_dataframe(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (2, None),
            (3, ""),
            (None, generate_text(2, 20)),
        ],
        ITEM_SCHEMA,
    )
    items = items.withColumn("doc_id", F.lit(0))
    assert_rows_equal(
        drop_contaminated(documents, items), [(*row, *"xxxx") for row in retained]
    )
    assert drop_contaminated(documents, items.limit(0)).count() == len(
        retained + contaminated
    )
    assert flag_contaminated(documents.limit(0), items).isEmpty()


def test_query_flags_13_gram_overlap_without_python_udfs(spark, data_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, stored(data_dir, "benchmark").text)
    )
    expected = [
        (row.doc_id, bool(benchmark_ngrams & extract_ngrams(row.text)))
        for row in stored(data_dir, "documents").itertuples()
    ]
    with written_tables() as tables:
        result = queries.contaminated_documents(spark, data_dir)
    for df in (*tables, result):
        assert_native_plan(df)
    assert_rows_equal(result.select("doc_id", "contaminated"), expected)
