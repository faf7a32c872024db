import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from lodestream.llm import private_data
from tests.llm.helpers import documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub(r"[^0-9]", "", match)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def plain_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]


def test_spans_of_fixed_form_equal_plain_search(spark):
    rng = random.Random(8)
    # Made-up contact data for the test, some of it broken on purpose.
    parts = ["a.b@c.example.org", "_x@y", "x@-.z", "@", "1.2.3.4", "256.1.1.1", "00010.0.0.255.7", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "0" * 13, "0" * 20, "+1 (212) 555-0100", "+12", "+4 ) ) 5", "😀", "é", " ", ".", "-", "\n", "7", "text"]
    texts: list[str | None] = [None, "", *parts, "a" * 20000, "1" * 20000, "a." * 9000 + "@b" + ".c" * 9000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(400)]
    docs = documents(spark, texts)
    rows = private_data.find(docs.union(docs.where("doc_id = 9"))).select("doc_id", private_data.written("base").alias("b")).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert r.b == ",".join(plain_spans(texts[r.doc_id])), texts[r.doc_id][:200]


def test_labels_of_known_secrets_reveal_others(spark):
    # Made-up secrets for the test.
    known = [f'see token = "{hashlib.sha1(bytes([i])).hexdigest()}" here' for i in range(9)]
    texts = [*known, 'TOKEN = "pa55w0rd-Q"!! x', "note: chapter12", "note: done", 'token = "mail7@a.example.org"', None]
    docs = documents(spark, texts)
    spans = {r.doc_id: r.s for r in private_data.find(docs).select("doc_id", private_data.written("spans").alias("s")).collect()}
    assert spans[9] == "secret:9:19" and spans[0] == "secret:13:53"
    assert spans[10] == spans[11] == spans[13] == "" and spans[12] == "email:9:28"
    clean = {r.doc_id: r.text for r in private_data.redact(docs).collect()}
    assert clean[9] == 'TOKEN = "<secret>"!! x' and clean[12] == 'token = "<email>"'
    assert clean[10] == texts[10] and clean[13] is None
    assert private_data.redact(docs).columns == docs.columns
    nameless = docs.where("doc_id in (9, 10)").withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r.text for r in private_data.redact(docs.unionByName(nameless)).where("doc_id is null").collect()) == sorted(
        [clean[9], clean[10]]
    )


def secrets_and_more(spark, texts):
    found = private_data.find(documents(spark, texts)).select("doc_id", private_data.written("spans").alias("s"))
    return {texts[r.doc_id]: r.s for r in found.collect()}


def test_values_behind_known_labels_reveal_further_labels(spark):
    # Made-up secrets for the test.
    texts = [f"token: {hashlib.sha1(bytes([i])).hexdigest()}" for i in range(200)]
    shared = [f"pa55-{i}-word" for i in range(12)]
    texts += [f"{label}: {value}" for label in ("token", "login") for value in shared]
    texts += ["login: other-7-word", "note: other-8-word"]
    spans = secrets_and_more(spark, texts)
    assert spans["login: other-7-word"] == "secret:7:19"
    assert spans["note: other-8-word"] == ""


def test_a_label_does_not_support_itself(spark):
    # Made-up addresses for the test.
    texts = [f"contact: user{i}@a.example.org" for i in range(5)]
    texts += [f"contact: {place}" for place in ("room1204b", "room1205b", "desk", "front", "hall", "office")]
    spans = secrets_and_more(spark, texts)
    assert spans["contact: room1204b"] == "" and spans[texts[0]].startswith("email:")


def test_empty_table(spark):
    docs = documents(spark, ["a"]).where("false")
    assert private_data.find(docs).count() == private_data.redact(docs).count() == 0


def test_time_follows_the_number_of_values(spark):
    """A text with 200,000 labelled values and a thousand addresses, made up for the test."""
    items = [f"key{i % 7 * 'x'}: v{i:06}" if i % 200 else f"mail: a{i}@b.example" for i in range(200_000)]
    text = " é ".join(items)
    start = time.monotonic()
    clean = private_data.redact(documents(spark, [text, "nothing to find"])).where("doc_id = 0").first().text
    taken = time.monotonic() - start
    assert clean == " é ".join(x if i % 200 else "mail: <email>" for i, x in enumerate(items))
    assert taken < 60
