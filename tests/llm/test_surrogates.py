"""Surrogates for personal data.  All names, addresses, numbers and secrets here are made up for the test."""

from __future__ import annotations

import re

from shelflake.llm import surrogates
from tests.llm.tables import documents, odd_texts

MADE_UP = ["Write to jo.doe@mail.example.com or call +1 (499) 555-0103.", "Card 4041894974608795, host 42.144.35.254.",
           'token = "1eb9c654e721b4f8" password=b7db7aa4a5fcc783', "Mr John Smith met Frau Berger; again Mr John Smith.",
           "госпожа Иванова", "jo.doe@mail.example.com"]


def test_entities_go_and_formats_stay(spark):
    rows = {r.doc_id: r for r in surrogates.replace_entities(documents(spark, MADE_UP + odd_texts()), "key").collect()}
    new = [rows[i].text for i in range(len(MADE_UP))]
    assert [rows[i].n_replaced for i in range(len(MADE_UP))] == [2, 2, 2, 3, 1, 1]
    assert re.fullmatch(r"Write to [a-z]{2}\.[a-z]{3}@[a-p]{8}\.example or call \+1 \(\d{3}\) \d{3}-\d{4}\.", new[0].replace(
        re.search(r"@(\w+)\.", new[0])[1], "abcdefgh"))
    assert re.fullmatch(r"Card 4\d{15}, host \d+\.\d+\.\d+\.\d+\.", new[1]) and "4041894974608795" not in new[1]
    assert re.fullmatch(r'token = "\w{16}" password=\w{16}', new[2])
    first, woman, again = re.findall(r"(?:Mr|Frau) (\w+(?: \w+)?)", new[3])
    assert first == again and first.split()[0] in surrogates.MALE_NAMES and woman != "Berger"
    assert re.fullmatch(r"госпожа [А-Я][а-я]+", new[4])
    assert new[5] in new[0]  # the same address gets the same surrogate everywhere
    assert [rows[len(MADE_UP) + i].text for i in range(len(odd_texts()))] == odd_texts()


def replaced(spark, texts):
    rows = surrogates.replace_entities(documents(spark, texts), "key").orderBy("doc_id").collect()
    return [r.text for r in rows]


def test_secrets_phones_and_people_in_many_forms_go(spark):
    hidden = {"DB_PASSWORD=hunter22x": "hunter22x", "client_secret: q8w7e6r5": "q8w7e6r5", '{"password": "abc def 12"}': "abc def 12",
              "call 1-800-555-0100 now": "800-555-0100", "at 020 7946 0958": "7946 0958", "Then John Smith left.": "Smith", "Ask Dr. Smith.": "Smith",
              "Mary Anne Miller": "Miller", "Mr Ludwig van Berg": "Berg", "Mrs Jane O'Neill-Ray": "Neill", "Dr. Smith came. Later Smith left.": "Smith"}
    for old, new, secret in zip(hidden, replaced(spark, list(hidden)), hidden.values(), strict=True):
        assert secret not in new and new != old, (old, new)
    plain = ["The tokenization: process of words", "General Public License", "On 01-02-2024 at 10:30", "Smith is not known here"]
    assert replaced(spark, plain) == plain


def test_forms_of_one_entity_share_surrogates(spark):
    people, phones, cards, secrets = replaced(spark, [
        "Mr John Smith, Mr. John Smith, Mr Smith, John Smith, Smith", "+1 (499) 555-0103, +14995550103, 499-555-0103, 1-499-555-0103",
        "4041894974608795, 4041 8949 7460 8795, 4041-8949-7460-8795", "password=b7db7aa4a5 token: \"b7db7aa4a5\""])
    given, family = people.split(", ")[3].split(" ")
    assert people == f"Mr {given} {family}, Mr. {given} {family}, Mr {family}, {given} {family}, {family}" and family != "Smith"
    assert len({re.sub(r"\D", "", p)[-10:] for p in phones.split(", ")}) == 1 and "555" not in phones[:17]
    assert len({re.sub(r"\D", "", c) for c in cards.split(", ")}) == 1 and "8949" not in cards
    assert len(set(re.findall(r"\w{10}", secrets))) == 1 and "b7db" not in secrets


def test_different_people_stay_apart(spark):
    names = surrogates.MALE_GIVEN[:40]
    new = replaced(spark, [f"{n} Smith" for n in names])
    assert len(set(new)) == len(names) and len({n.split(" ")[1] for n in new}) == 1


def test_equal_surrogates_are_drawn_again(spark, monkeypatch):
    def few(entity, key, attempt):
        return surrogates.F.concat(surrogates.F.lit("host-"), surrogates.F.pmod(surrogates.F.xxhash64(entity, attempt), surrogates.F.lit(12)))

    monkeypatch.setattr(surrogates, "surrogate", few)
    hosts = [f"10.0.0.{k}" for k in range(6)]
    rows = surrogates.replace_entities(documents(spark, hosts + [" ".join(hosts)]), "key").orderBy("doc_id").collect()
    assert len({r.text for r in rows[:6]}) == 6
    assert rows[6].text == " ".join(r.text for r in rows[:6])


def test_formats_with_few_free_values_get_longer(spark):
    """More than half of all four-digit secrets, and every mailbox of one letter."""
    pins = [f"pwd='{n:04}'" for n in range(0, 10_000, 10) for n in range(n, n + 6)]
    boxes = [f"{c}@mail.example.com" for c in "abcdefghijklmnopqrstuvwxyz"]
    *new, mail = replaced(spark, ["\n".join(pins[at:at + 500]) for at in range(0, len(pins), 500)] + [" ".join(boxes)])
    values = re.findall(r"'(\d+)'", " ".join(new))
    assert len(values) == len(set(values)) == len(pins) and not set(values) & {p[5:9] for p in pins}
    assert len(set(mail.split())) == len(boxes)


def test_no_rows(spark):
    assert surrogates.replace_entities(documents(spark, []), "key").count() == 0
