"""Base spans against plain regular expressions, and spans that depend on the text alone."""

import random
import re

from pyspark.sql import functions as F

from starling.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def real(kind, found):
    number = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number)))
        return 16 <= len(number) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(number) <= 15


def test_base_spans_agree_with_plain_patterns(spark):
    # Made-up fragments of addresses and numbers, put together at random.
    rng = random.Random(6)
    parts = ["a@b.example", "@", ".", "-", " ", "+49 (30) ", "4111 1111 1111 1111", "10.0.0.1", "255.", "é", "😀", "x.y", "12", "(", ")", "%", "0", "+"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(600)] + [" ".join(rng.choices(parts, k=3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "row_id long, text string")
    found = {(r.row_id, r.kind, r.start, r.end, r.before, r.after) for r in personal_data.candidates(docs).where("base").collect()}
    expected = set()
    for i, text in enumerate(texts):
        for kind, pattern in PLAIN.items():
            for m in re.finditer(pattern, text):
                if real(kind, m[0]):
                    expected.add((i, kind, m.start(), m.end(), text[max(0, m.start() - personal_data.AROUND) : m.start()], text[m.end() : m.end() + 1]))
    assert found == expected and len(expected) > 1000


def test_many_spans_in_one_text(spark):
    # Made-up addresses, more than one block of them, some of which touch.
    text = "; ".join(f"m{i}@x.example{',' * (i % 2)}10.0.{i % 250}.7" for i in range(700))
    clean = personal_data.redact(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text
    assert clean == re.sub(PLAIN["ip"], "<ip>", re.sub(PLAIN["email"], "<email>", text))
    assert set(personal_data.span_model(spark).thresholds) == set(personal_data.WIDE)


def test_spans_do_not_depend_on_the_table(spark, data_root):
    text = "x12 (at) 3.ab y, card 4111.1111.1111.1111, jo [at] mail.example.org or 0262 555-0152"  # made up
    alone = spark.createDataFrame([(-1, text)], "doc_id long, text string")
    beside = alone.unionByName(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text"))
    first, second = (personal_data.redact(t).where(F.col("doc_id") == -1).first().text for t in (alone, beside))
    assert first == second and "<card>" in first
