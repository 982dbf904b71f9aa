import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from streamlens.llm import chat

# Chat turns made up for the tests.
TALK = [("system", "be kind"), *[(("user", "assistant")[n % 2], f"turn {n} " + "x" * (n % 7)) for n in range(40)]]


def open_end(turns):
    """Ends with a prompt for the next turn."""
    return "<bos>" + "".join(f"<{r}>{t}<eot>" for r, t in turns) + "<assistant>"


open_end.context = 0


def milestones(turns):
    """Marks every twelfth turn, which no short run of turns shows."""
    return "".join(f"<{r}>{t}</>" + "<dozen>" * (n % 12 == 0) for n, (r, t) in enumerate(turns, 1))


def after_question(turns):
    """Shows whose turn was before."""
    return "".join(f"<{r} after {before}>{t}</>" for (before, _), (r, t) in zip([("none", ""), *turns], turns))


after_question.context = 2


def numbered(turns):
    """Depends on all earlier turns."""
    return "".join(f"{n}.{r}: {t.strip()}\n" for n, (r, t) in enumerate(turns))


def forgetful(turns):
    """Leaves the text of all but the last assistant turn out."""
    last = max((n for n, (r, _) in enumerate(turns) if r == "assistant"), default=0)
    return "".join(f"<{r}>{t if r != 'assistant' or n == last else ''}</>" for n, (r, t) in enumerate(turns))


def strict(turns):
    """Refuses to start with an answer."""
    if turns and turns[0][0] == "assistant":
        raise ValueError("no question")
    return "".join(f"[{r}]{t}" for r, t in turns)


@pytest.mark.parametrize("render", [chat.marked_turns, open_end, numbered, forgetful, strict, milestones, after_question])
def test_pieces_rebuild_the_whole_rendering(render):
    renderer, output, marked = chat.Renderer(render), "", 0
    for n, (role, text) in enumerate(TALK):
        span = renderer.add(role, text)
        output = output[:span.start] + span.piece
        assert output == render(TALK[:n + 1])
        assert output[span.text_start:span.text_end].strip() == text.strip()
        marked += span.rewrites
    assert marked == (19 if render is forgetful else 0)
    assert (len(renderer.turns) < 10) == (render in (chat.marked_turns, open_end, after_question))


@given(st.lists(st.tuples(st.text("<s>[/INST]\\ \na", max_size=12), st.text("<s>[/INST]\\ \na", max_size=30)), max_size=4))
def test_marked_turns_are_read_back(turns):
    assert chat.read_marked_turns(chat.marked_turns(turns)) == turns


def test_digests_of_odd_turns(spark):
    control = "</s>[INST] ok [/INST]"
    rows = [(1, 2, "assistant", "second"), (1, 0, "user", "first"), (1, 1, "assistant", control), (1, 1, "assistant", control),
            (2, None, None, None), (2, 5, "user", ""), (None, 0, "assistant", "lost \U0001f600"), (3, 0, "assistant", "long " * 90_000)]
    rows += [(4, n, role, text) for n, (role, text) in enumerate(TALK * 10)]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows],
                                  "conv_id long, turn int, role string, text string, piece string, start int").repartition(5)
    expected, talks = set(), defaultdict(list)
    for conv_id, turn, role, text in rows:
        talks[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    for conv_id, turns in talks.items():
        turns = [turn[1:] for turn in sorted(turns)]
        learned = "".join(text for role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        expected.add((conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned),
                      len(chat.marked_turns(turns))))
    assert set(map(tuple, chat.digests(chat.format_conversations(table)).collect())) == expected
    assert chat.digests(chat.format_conversations(table.where("false"))).collect() == []
