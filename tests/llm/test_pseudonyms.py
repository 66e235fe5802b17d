from datetime import date

import pytest
from pyspark.sql import functions as F

from charweave.llm.pseudonyms import luhn_digit, permute, pseudonymise, pseudonymise_documents

KEY = b"test"
# Made-up personal data.
TEXT = (
    "Write to ann.lee7@mail.example.com or ANN.LEE7@MAIL.EXAMPLE.COM,\ncall +1 (974) 555-3436; card 4539148803436467,"
    ' 4539 1488 0343 6467; from 172.16.254.1 on 2024-02-29, 31.12.1999. token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"'
)


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1000])
def test_permutation(size):
    new = [permute(i, size, KEY) for i in range(size)]
    assert sorted(new) == list(range(size))
    assert [permute(i, size, KEY, back=True) for i in new] == list(range(size))


def test_formats_are_kept_and_values_linked():
    new, counts = pseudonymise(TEXT, KEY)
    assert counts == {"email": 2, "phone": 1, "card": 2, "ip": 1, "date": 2, "secret": 1}
    assert pseudonymise(new, KEY, back=True)[0] == TEXT
    lines, old = new.split("\n"), TEXT.split("\n")
    low, high = lines[0][9:-1].split(" or ")
    assert low.upper() == high and low != "ann.lee7@mail.example.com"
    cards = lines[1].split("card ")[1].split("; from")[0].split(", ")
    assert cards[0] == cards[1].replace(" ", "") and luhn_digit(cards[0][:-1]) == cards[0][-1]
    assert date.fromisoformat(lines[1].split(" on ")[1][:10])
    assert not set(lines[1].split()) & {w for w in old[1].split() if any(c.isdigit() for c in w)} - {"+1"}


def test_secrets_without_digits_are_replaced_and_linked():
    # Made-up password.
    line = "password = correct-horse-battery-staple"
    new, counts = pseudonymise(line, KEY)
    assert counts == {"secret": 1} and new != line and pseudonymise(new, KEY, back=True)[0] == line
    assert pseudonymise(f"see page 2\n{line}\n{line}, page 2", KEY)[0] == f"see page 2\n{new}\n{new}, page 2"


def test_numbers_that_are_not_personal_stay():
    text = "Version 2.0.1, order 4539148803436468, 2023-02-30, 300.1.1.1, page 12 and 3.14159"
    assert pseudonymise(text, KEY) == (text, {})


def test_documents(spark):
    rows = [(1, TEXT), (2, None), (3, ""), (4, "clean"), (5, "x " * 200_000 + "a1@b.example.org"), (1, TEXT)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("replaced", F.lit("clash"))
    got = pseudonymise_documents(docs, KEY).collect()
    assert [r["text"] for r in got[1:4]] == [None, "", "clean"] and [r["replaced"] for r in got[1:4]] == [{}] * 3
    assert got[0] == got[5] and got[0]["replaced"]["card"] == 2 and got[4]["replaced"] == {"email": 1}
    assert pseudonymise_documents(docs.limit(0), KEY).count() == 0
