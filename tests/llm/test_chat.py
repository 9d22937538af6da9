"""Chat formatting: folding of events and exact return of every text. All chats here are made up."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from roadlake.llm.chat import CONTROL_STRINGS, escape, format_conversations, read_turns, render, unescape

pieces = st.lists(st.sampled_from([*CONTROL_STRINGS, "<", "|", "im_start|>", "/s>", "[", "INST]", "\\", "\n", "a"]), max_size=12).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.just("assistant"), pieces), pieces), max_size=4))
def test_round_trip(turns):
    formatted, learned = render(turns)
    assert read_turns(formatted) == turns
    assert [unescape(formatted[s["start"] : s["past"]]) for s in learned] == [text for role, text in turns if role == "assistant"]
    assert not any(c in escape(text) for _, text in turns for c in CONTROL_STRINGS)


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, 1, "start", "user", "hullo"),
        (1, 1, 1, "edit", "user", "hello"),
        (1, 2, 2, "start", "assistant", None),
        (1, 3, 2, "delta", "assistant", "no"),
        (1, 4, 2, "regenerate", "assistant", None),
        (1, 5, 2, "delta", "assistant", "hi "),
        (1, 6, 2, "delta", "assistant", "there"),
        (2, 9, 1, "delta", None, None),
        (None, 1, 1, "start", "user", "lost"),
    ]
    frame = spark.createDataFrame(log, "conv_id bigint, seq bigint, message bigint, kind string, role string, text string")
    found = {r.conv_id: read_turns(r.formatted) for r in format_conversations(frame).collect()}
    assert found == {1: [("user", "hello"), ("assistant", "hi there")], 2: [("", "")]}
    assert format_conversations(frame.limit(0)).collect() == []
