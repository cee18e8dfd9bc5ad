"""Contexts in which known personal data stand lead to identifiers that no fixed form covers."""

from wqflow.llm.personal_data import personal_data


def test_context_of_known_addresses_finds_an_unknown_form(spark):
    # Made-up addresses: the last has letters that the fixed form of addresses doesn't know.
    texts = [f"for help contact {name}@example.org today" for name in ("ann", "bob", "cem", "dia", "eva", "fay", "gil", "hal")]
    texts += ["for help contact jörg@müller.de today", "room 12345 is free", None]
    found = {r["doc_id"]: r for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0]["spans"] == found[0]["base"] == "email:17:32"
    assert found[8]["base"] == "" and found[8]["spans"] == "context:17:31"
    assert found[9]["spans"] == found[10]["spans"] == ""


def test_context_of_known_phones_finds_national_numbers_and_accounts(spark):
    # Made-up numbers; the card number fails its check digit.
    unknown = ["555-123-4567", "(555) 123-4567", "123-45-6789", "12345678", "DE00 1234 5678 9012 3456 00"]
    texts = [f"call me on +1 (212) 555-01{i} tonight" for i in range(10, 22)] + [f"call me on {x} tonight" for x in unknown]
    texts += ["call me on 4111 1111 1111 1112 tonight", "lot 12345678 of 2019"]
    found = [r["spans"] for r in personal_data(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert found == ["phone:11:28"] * 12 + [f"context:11:{11 + len(x)}" for x in unknown] + ["", ""]
