import duckdb
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, get_physical_plan
from tieout.llm.chat import ChatTemplate, rotate_perspectives
from tieout.settings import SLICE_ROWS, configured
from tieout.warehouse import load_equivalent_sql

# All chat turns in this module are synthetic test data.
TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[[", "]]", "", ":")


def test_each_participant_becomes_the_assistant_once(table):
    turns = [
        (1, 3, "ann", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "ann", "Hi 😀"),
        (1, 2, "bo b", "Yo"),
    ]
    rotated = rotate_perspectives(
        table(turns, TURNS_SCHEMA).withColumns({"speaker": lit(1), "part": lit(1)})
    )
    assert get_physical_plan(rotated).count("Exchange") == 1
    ann, bob = sorted(rotated.collect())
    assert ann.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYo<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [ann.text[start:end] for start, end in ann.loss_spans] == [
        "Hi 😀<|im_end|>",
        "Bye<|im_end|>",
    ]
    assert [bob.text[start:end] for start, end in bob.loss_spans] == ["Yo<|im_end|>"]
    assert (bob.speaker, bob.n_turns, bob.text.count("user name=ann")) == ("bo b", 4, 2)


def test_handles_nulls_ties_duplicates_and_injected_delimiters(table, both_plans):
    turns = [
        (None, None, "a", "z"),
        (None, 1, None, None),
        *[(None, 1, "a", "y")] * 2,
        (2, 0, "system", "alone"),
    ]
    assert_rows_equal(
        rotate_perspectives(
            table([*turns, (3, 0, "a", "]]][[[")], TURNS_SCHEMA), BRACKET_TEMPLATE
        ).drop("part", "loss_spans"),
        [
            (None, "a", 3, "[[assistant\ny]][[user:unknown\n]][[assistant\nz]]"),
            (None, "unknown", 3, "[[user:a\ny]][[assistant\n]][[user:a\nz]]"),
            (3, "a", 1, "[[assistant\n]\u200b]\u200b][\u200b[\u200b[]]"),
        ],
    )


def test_splits_large_conversation_without_losing_turns(spark, table):
    turns = [
        (0, n, "abc"[n % 3], "x" * 2_000_000 if n == 5000 else str(n))
        for n in range(9000)
    ] + [(1, 0, "a", "!")]
    with configured(spark, {SLICE_ROWS: 500}):
        sliced = sorted(
            rotate_perspectives(
                table(turns, TURNS_SCHEMA), BRACKET_TEMPLATE, part_chars=10_000
            ).collect()
        )
    assert sliced == sorted(
        rotate_perspectives(
            table(turns, TURNS_SCHEMA), BRACKET_TEMPLATE, part_chars=10_000
        ).collect()
    )
    assert max(row.n_turns for row in sliced) < 300
    loss_texts = [
        row.text[start : end - 2]
        for row in sliced
        if row.speaker == "c"
        for start, end in row.loss_spans
    ]
    assert loss_texts == [text for _, _, speaker, text in turns if speaker == "c"]


def test_every_participant_gets_all_turns_when_a_turn_exceeds_part_size(
    table, both_plans
):
    question = "why? " * 60
    turns = [
        (1, 0, "system", "Be kind"),
        (1, 1, "ann", question),
        (1, 2, "bob", "Because"),
    ]
    rotated = rotate_perspectives(
        table(turns, TURNS_SCHEMA), BRACKET_TEMPLATE, part_chars=250
    ).collect()
    ann_prefix, bob_prefix = (
        f"[[system\nBe kind]][[{role}\n{question}]]"
        for role in ("assistant", "user:ann")
    )
    assert [
        (row.speaker, row.text, [row.text[a:b] for a, b in row.loss_spans])
        for row in sorted(rotated)
    ] == [
        ("ann", ann_prefix, [question + "]]"]),
        ("bob", bob_prefix, []),
        ("ann", ann_prefix + "[[user:bob\nBecause]]", []),
        ("bob", bob_prefix + "[[assistant\nBecause]]", ["Because]]"]),
    ]


def test_later_parts_repeat_initial_and_latest_system_turns_and_match_sql(
    table, both_plans
):
    speakers = ["system"] * 3 + ["ann", "system", "bob", "system", "ann", "bob", "cy"]
    turns = [
        (None, n, speaker, str(n) * (260_000 if n in (1, 5, 8) else 1))
        for n, speaker in enumerate(speakers)
    ]
    rotated = (
        rotate_perspectives(table(turns, TURNS_SCHEMA))
        .orderBy("part", "speaker")
        .toArrow()
        .to_pylist()
    )
    assert [line[0] for line in rotated[-1]["text"].splitlines()[1::2]] == list(
        "012689"
    )
    conn = duckdb.connect().register(
        "conversations", table(turns, TURNS_SCHEMA).toArrow()
    )
    expected = (
        conn.sql(load_equivalent_sql("tieout.llm")["chat_perspectives"])
        .order("part, speaker")
        .fetchall()
    )
    assert [tuple(row.values()) for row in rotated] == expected


def test_empty_input_returns_no_examples(table):
    assert rotate_perspectives(table([], TURNS_SCHEMA)).collect() == []
