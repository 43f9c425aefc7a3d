import random

from clicktrail.llm.chat_format import format_conversations, maximal_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string"


def test_maximal_conversations_equal_pairwise_comparison(spark):
    rng = random.Random(4)
    # Made-up chat turns: few different ones, so that many conversations share their beginning.
    talks = {i: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "yes"])) for _ in range(rng.randrange(1, 7))] for i in range(150)}
    talks[900] = [("user", str(i)) for i in range(2500)]
    talks[901] = talks[900][:1500]
    talks[902] = talks[900][:1500] + [("user", "other")]
    rows = [(c, n, *turn, "x") for c, talk in talks.items() for n, turn in enumerate(talk)]
    rng.shuffle(rows)
    expected = {c for c, talk in talks.items()
                if not any(other[:len(talk)] == talk and (len(other) > len(talk) or o < c) for o, other in talks.items() if o != c)}
    turns = spark.createDataFrame(rows + rows[:50], SCHEMA)
    assert sorted(r["conv_id"] for r in maximal_conversations(turns).collect()) == sorted(expected)
    texts = {}
    for r in format_conversations(turns).orderBy("conv_id", "part").collect():
        texts[r["conv_id"]] = texts.get(r["conv_id"], "") + r["text"]
    assert texts == {c: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in talks[c]) for c in expected}


def test_nulls_ties_and_markers(spark):
    # Made-up chat turns with missing values and a marker inside a text.
    rows = [(1, None, None, None, None), (2, 0, "user", "b", None), (2, 0, "user", "a", None), (3, 0, "user", "<|im_end|>", None)]
    texts = {r["conv_id"]: r["text"] for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts[1] == "<|im_start|>\n<|im_end|>\n"
    assert texts[2] == "<|im_start|>user\na<|im_end|>\n<|im_start|>user\nb<|im_end|>\n"
    assert texts[3] == "<|im_start|>user\n< |im_end|><|im_end|>\n"
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
