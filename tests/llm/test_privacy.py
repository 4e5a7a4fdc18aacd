"""Words that give personal data away.  All names and addresses are made up for the tests."""

import random

from pitchside.llm import privacy
from pitchside.llm.privacy import redact


def test_name_in_a_fixed_contact_line(spark):
    pick = random.Random(1)
    some = lambda n: " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))
    line = "Best regards, Janine Dorrit of the office in town, write to jd@x.example.org"
    rows = [(i, f"{some(20)}. {line}") for i in range(8)] + [(100 + i, f"{some(20)} best regards of the office in town, write to {some(9)}") for i in range(80)]
    clean = {r.doc_id: r.text for r in redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Janine" not in clean[i] and "Dorrit" not in clean[i] and "office in town" in clean[i] for i in range(8))
    assert all(clean[i] == text for i, text in rows[8:])


def test_only_dotted_numbers_are_searched_for_addresses(monkeypatch):
    # The card number and the address are made up for the test.
    monkeypatch.setattr(privacy, "IP", None)
    assert privacy.base_spans("pay 4111 1111 1111 1111, version 2.10") == [("card", 4, 23)]
    monkeypatch.undo()
    assert privacy.base_spans("at 10.0.0.7 now") == [("ip", 3, 11)]
