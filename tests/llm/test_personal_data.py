import random
import re

from tickerlake.llm import personal_data as pd_

# Invented texts and numbers; none belongs to a person.
TEXTS = [
    "", "no data", "a@b.c_d@e.f x@y", "me@mail.example.com.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "+49 (30) 555 01 23. +1 2", "+1" + " " * 50 + "x",
    "a" * 3000 + "@", "1" * 3000, "1." * 1000, "@" * 500, "0" * 5000 + ".1.1.1", "é 😀 me@a.b",
]


def by_plain_patterns(text):
    """The four patterns as written, each searched from left to right."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p[-4000:]) < 256 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and pd_.passes_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]
    return pd_.in_order(found)


def test_patterns_match_their_plain_form():
    rng = random.Random(1)
    made = ["".join(rng.choices("ab1234567890..  --+@()_", k=rng.randint(5, 80))) for _ in range(4000)]
    for text in [*TEXTS, *made]:
        assert pd_.pattern_spans(text) == by_plain_patterns(text), text[:80]


def test_check_digit():
    assert pd_.passes_luhn("4111111111111111") and not pd_.passes_luhn("4111111111111112")


def made_documents(spark):
    rows = [(i, f"Call +1 (555) {i:03} 0{i:03} or write me{i}@mail.example.com today {1800 + i}. Again: +1 (555) {i:03} 0{i:03}, {1800 + i}") for i in range(200)]
    rows += [(1000, None), (1001, ""), (None, "card 4111 1111 1111 1111"), (1001, "")]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kind int")


def test_repeated_half_of_a_phone_number_is_found(spark):
    field = pd_.fit_field(made_documents(spark))
    text = "+1 (555) 555 0123 is my number. " + "word " * 50 + "Once more: 0123 or 2024."
    spans = pd_.pattern_spans(text)
    more = field.more_spans(text, spans)
    assert [text[a:b] for _, a, b in more] == ["0123"]
    assert field.more_spans("In 2024 there were 17 of 36 left.", []) == []


def test_rows_and_redaction(spark):
    documents = made_documents(spark)
    field = pd_.fit_field(documents)
    rows = pd_.find_personal_data(documents, field).collect()
    assert len(rows) == 204
    assert all(s in r["spans"] for r in rows for s in r["pattern_spans"])
    texts = {r["doc_id"]: r["text"] for r in pd_.redact(documents, field).collect()}
    assert texts[1000] is None and texts[1001] == "" and texts[None] == "card [CARD]"
    assert texts[7].startswith("Call [PHONE] or write [EMAIL] today 1807. Again: [PHONE], 1807")
    empty = documents.limit(0)
    assert pd_.find_personal_data(empty, pd_.fit_field(empty)).count() == 0


def made_number(rng, valid):
    """Sixteen made-up digits with dashes that pass or fail the check of card numbers."""
    while True:
        digits = "".join(rng.choices("0123456789", k=16))
        if pd_.passes_luhn(digits) == valid:
            return "-".join(digits[i : i + 4] for i in range(0, 16, 4))


def test_mistyped_cards_are_found_and_references_left_alone(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        card, reference = made_number(rng, True), made_number(rng, False)
        rows.append((i, f"Paid with {card} for {reference} . Card: {card} and reference: {reference}"))
    field = pd_.fit_field(spark.createDataFrame(rows, "doc_id long, text string"))
    found = wrong = 0
    for _ in range(200):
        card, reference = made_number(rng, True), made_number(rng, False)
        place = rng.choice([i for i in range(19) if card[i] != "-"])
        typo = card[:place] + str((int(card[place]) + 1) % 10) + card[place + 1 :]
        text = f"Paid with {card} today. " + "word " * 30 + f"Reference {reference} of 2001. Card again: {typo} please."
        more = [text[a:b] for _, a, b in field.more_spans(text, pd_.pattern_spans(text))]
        found += typo in more
        wrong += len(set(more) - {typo})
    assert found == 200 and wrong == 0


def test_shapes_and_similar_tokens():
    assert pd_.shape("+1-555-0123x") == "+9-999-9999a" and pd_.shape("1." * 30 + "a") != pd_.shape("1." * 30 + "1")
    tokens = pd_.tokens_of("12345678 x 12345679 y 87654321 z 123 123 02345678", [])
    assert sorted(map(tuple, tokens.repeats.tolist())) == [(0, 1), (0, 5)]
