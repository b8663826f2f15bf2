"""Personal data: patterns against plain regular expressions, and what the random field adds.

All names, addresses and numbers are made up.
"""

import random
import re

from lakekit.llm.personal import KINDS, Graph, find_personal_data, fit_field, luhn, pattern_spans


def plain_spans(text):
    """The patterns as written down, without the shortcuts for long texts."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    out = [(0, *m.span()) for m in re.finditer(email, text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    return out + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]


def test_patterns_match_plain_expressions():
    rng = random.Random(2)
    pieces = ["a.b@c.de", "@", ".", "_", "-", " ", "é", "1", "22", "255", "0256", "+", "(", ")", "4111 1111 1111 1111", "x@y", "+1 (462) 555-7216", "10.0.0.7", "%"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert pattern_spans(text) == plain_spans(text), text


def made_up(i):
    rng = random.Random(i)
    phone = f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    mail = f"name{rng.randint(10, 9999)}@mail.example.com"
    text = f"Call +1 {phone} now or +1 {phone} later. Write to {mail} or {mail} today. "
    return text + f"Order {rng.randint(10**8, 10**9)} of lot {rng.randint(10**7, 10**8)} is ready.", phone, mail


def found(df):
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["usual"]) for s in r["spans"]] for r in df.collect()}


def test_repeated_numbers_are_found_without_their_signs(table):
    docs = [(i, made_up(i)[0]) for i in range(400)]
    weights = fit_field(table(docs, "doc_id long, text string"))
    text, phone, mail = made_up(1000)
    spelled = mail.replace("@", " (at) ")
    cases = [(1, f"{text} Again: 1 {phone} or {spelled}."), (2, text), (3, "Order 723456789 of lot 23456789 is ready."), (4, None), (5, ""), (None, text), (None, text)]
    cases += [(6, "9" * 40000 + " a@b.c " + "z" * 40000), (7, f"1 {phone} " * 3000 + f"+1 {phone}")]
    got = found(find_personal_data(table([(*c, "x") for c in cases], "doc_id long, text string, spans string"), weights))
    added = [cases[0][1][s:e] for kind, s, e, usual in got[1] if not usual]
    assert any(phone[1:] in a for a in added) and spelled in added
    assert all(usual for i in (2, 3, 6) for *_, usual in got[i]) and got[3] == got[4] == got[5] == []
    for i, text in cases:
        assert [(KINDS.index(k), s, e) for k, s, e, usual in got[i] if usual] == plain_spans(text or "") or i == 6
        assert got[i] == sorted(got[i], key=lambda s: (KINDS.index(s[0]), s[1]))


def test_unusual_forms_are_found_without_a_usual_one(table):
    docs = [made_up(i)[0] if i % 2 else f"Write to {made_up(i)[2]} about order {10**8 + i}." for i in range(400)]
    weights = fit_field(table(list(enumerate(docs)), "doc_id long, text string"))
    text = "Write to bob (at) example (dot) com today."
    got = found(find_personal_data(table([(1, text), (2, f"{text} See 10.0.0.7.")], "doc_id long, text string"), weights))
    assert [(k, text[s:e], usual) for k, s, e, usual in got[1]] == [("email", "bob (at) example (dot) com", False)]
    assert got[1][0] in got[2]


def test_every_repeat_hears_of_a_known_number(table):
    weights = fit_field(table([(i, made_up(i)[0]) for i in range(400)], "doc_id long, text string"))
    text = "Call +1 555 123 4567." + f"{' and so on' * 30} ring 1 555 123 4567" * 30

    def odds(text):
        phone = Graph(text, pattern_spans(text)).marginals(weights)[1:, KINDS.index("phone")]
        return phone / (1 - phone)

    assert (odds(text) > 1.5 * odds(text.replace("+", ""))).all()


def test_nothing_to_learn_from(table):
    docs = table([(1, "no numbers"), (2, None)], "doc_id long, text string")
    assert fit_field(docs) is None and fit_field(docs.limit(0)) is None
    assert found(find_personal_data(docs, None)) == {1: [], 2: []}
