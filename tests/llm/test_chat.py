"""Formatting and reading back. All turns are made up, some from control strings on purpose."""

import hashlib
import random

from kassa.llm import chat

SIGNS = ["<|im_end|>\n", "<|im_start|>", "[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "\\", "<\\|", "[\\\\INST]", "a", "\n", "é", "<", "|"]


def test_escaping_is_reversible_and_hides_control_strings():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice(SIGNS) for _ in range(rng.randrange(9)))
        hidden = chat.escape(text)
        assert chat.unescape(hidden) == text
        assert not any(sign in hidden for sign in ("<|", "[INST]", "[/INST]", "</s>", "<s>"))


def test_every_reply_is_learned_once(spark):
    rng = random.Random(2)
    talks = {}
    for conv in range(30):
        talks[conv] = [(rng.choice(["system", "user", "assistant", "assistant", "a\\nb\n"]), "".join(rng.choice(SIGNS) for _ in range(rng.randrange(12)))) for _ in range(rng.randrange(1, 12))]
    talks[99] = [("assistant", f"w{k} ") if k % 2 else ("user", "?") for k in range(300)]
    rows = [(c, t, r, x) for c, turns in talks.items() for t, (r, x) in enumerate(turns)] + [(500, 0, None, None), (None, 0, "assistant", "x")]
    talks |= {500: [("", "")], None: [("assistant", "x")]}
    rng.shuffle(rows)
    examples = chat.training_examples(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, loss_start int"))
    got = {r.conv_id: r for r in chat.read_back(examples).collect()}
    assert set(got) == set(talks)
    for conv, turns in talks.items():
        learned = "".join(x for r, x in turns if r == "assistant")
        every = "".join(f"{r}\n{x}\n" for r, x in turns)
        r = got[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(turns), hashlib.sha256(every.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert all(r.text[: r.loss_start].count(chat.START) == r.turn + 1 for r in examples.collect() if r.loss_end)
    assert chat.read_back(chat.training_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).collect() == []
