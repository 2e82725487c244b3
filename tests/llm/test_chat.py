"""Roles of chat transcripts. All chats are made up for the test."""

from itertools import product

import numpy as np

from motionlake.llm import chat


def _made(i):
    """A transcript with one marker missing now and then, and its states."""
    lines, states = ["System: Be kind."], ["system"]
    for k in range(4):
        role = ("user", "assistant")[k % 2]
        marker = "" if (i + k) % 7 == 0 and k else f"{role.title()}: "
        text = "How does it go on?" if role == "user" else "It goes on like this, with a longer explanation of every step."
        lines += [marker + text] + ["", "And more lines."] * (role == "assistant")
        states += [role] + [role + "+"] * 2 * (role == "assistant")
    return "\n".join(lines), states


def test_roles_are_recovered_and_rendered(spark):
    made = spark.createDataFrame([_made(i) for i in range(60)], "text string, states array<string>")
    model = chat.fit(made)
    texts = [_made(100)[0], "Q: Made up?\nA: Yes.\n\nIndeed.", None, "", "  \n ", "no marker at all", "User: again\n" * 4000]
    rows = chat.parse(spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, turns int"), model).collect()
    roles = [[t.role for t in r.turns] for r in rows]
    assert roles[0] == ["system"] + ["user", "assistant"] * 2
    assert rows[1].rendered == "<|user|>\nMade up?\n<|assistant|>\nYes.\n\nIndeed.\n"
    assert roles[2:5] == [[], [], []] and rows[2].rendered == "" and len(roles[5]) == 1
    assert chat.parse(made.where("false"), chat.fit(made.where("false"))).count() == 0


def test_roles_against_a_search_over_all_paths():
    random = np.random.default_rng(4)
    table = lambda rows, columns: np.log(random.dirichlet(np.ones(columns), rows))
    lines = ["User: made up?", "", "and more", "Assistant: a longer answer", "It ends."]
    for n in range(1, 6):
        model = {"next": table(7, 6)} | {str(k): table(6, size) for k, size in enumerate((4, 3, 3, 4, 2))}
        seen = [chat.features(line, lines[i - 1] if i else None) for i, line in enumerate(lines[:n])]

        def chance(path):
            moves = sum(model["next"][a, b] for a, b in zip((-1, *path), path))
            return moves + sum(model[str(k)][state, value] for state, row in zip(path, seen) for k, value in enumerate(row))

        best = max(map(chance, product(range(6), repeat=n)))
        assert abs(chance(chat.likeliest(lines[:n], model)) - best) < 1e-9
