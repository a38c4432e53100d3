"""Personal data: forms against plain patterns, and identifiers that only their context or their likeness gives away."""

import random
import re

import pytest

from canopy.llm.personal_data import by_form, find_personal_data, passes_luhn

SCHEMA = "doc_id bigint, text string, kind string, row string, patterns int"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The forms searched for one by one, without any shortcut."""
    found = {}
    for kind, form in FORMS.items():
        spans = []
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m.group())
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                spans.append(m.span())
        found[kind] = spans
    return found


def test_forms_match_plain_patterns():
    rng = random.Random(11)
    parts = ["a@b.c", "@", ".", "-", "+", "1", "23", "256", " ", "(", "é", "x_", "%", "4539578763621486", "+4412345678", "1.2.3.4", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert by_form(text) == plain_spans(text), text


@pytest.mark.parametrize("text", ["1" * 300_000, "a" * 300_000 + "@", "@" * 300_000, "1." * 150_000, "+1 " * 100_000, "1 " * 150_000])
def test_long_runs_take_linear_time(text):
    by_form(text)


def card_number(rng):
    """A number invented for the test that passes the check of its last digit."""
    head = "4" + "".join(rng.choices("0123456789", k=14))
    return next(head + d for d in "0123456789" if passes_luhn(head + d))


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(3)
    # All names and numbers are made up.
    texts = [f"{rng.choice(['we', 'they', 'you'])} call me at +1 (555) 555-{k:04d} {rng.choice(['now', 'soon', 'today'])}" for k in range(40)]
    texts += [f"paid with {card_number(rng)} {rng.choice(['in', 'by', 'on'])} part" for _ in range(40)]
    texts += [f"order number {rng.randrange(10**9, 10**10)} left" for _ in range(40)]
    n = len(texts)
    joined = f"both +1 (555) 555-1234 {card_number(rng)} here"
    texts += [joined, joined, "please call me at 0171 555 1234 soon", "order number 5551234567 left", None, "", "x" * 300_000 + " a.b@example.com"]
    rows = [(k, t, "clash", None, k) for k, t in enumerate(texts)] + [(n, joined, None, None, None)]
    out = {}
    for r in find_personal_data(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect():
        out.setdefault(r.doc_id, []).append(r)
    return n, texts, out


def values(texts, row):
    return [(s.kind, texts[row.doc_id][s.start : s.end]) for s in row.spans]


def test_identifiers_that_run_into_each_other_are_found(found):
    n, texts, out = found
    assert len(out[n]) == 2, "a repeated row has a result of its own"
    for row in [*out[n], *out[n + 1]]:
        assert row.seeds == []
        assert [kind for kind, _ in values(texts, row)] == ["card", "phone"]
        assert values(texts, row)[1][1] == "+1 (555) 555-1234"


def test_context_finds_numbers_of_another_form(found):
    n, texts, out = found
    assert values(texts, out[n + 2][0]) == [("phone", "0171 555 1234")]


def test_other_numbers_and_empty_texts_stay_clean(found):
    n, texts, out = found
    assert not any(out[k][0].spans for k in range(80, 120))
    assert [out[n + k][0].spans for k in (3, 4, 5)] == [[], [], []]
    assert values(texts, out[n + 6][0]) == [("email", "a.b@example.com")]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []
