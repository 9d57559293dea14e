"""Source divergence, personal data and importance resampling against plain Python versions and SQL."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from leadline.llm.divergence import source_divergence
from leadline.llm.importance import resample
from leadline.llm.personal_data import BASE_NAMES, find, personal_data
from leadline.llm.queries import DOCUMENT_DIVERGENCE_SQL, document_divergence, document_personal_data, document_resampling
from leadline.llm.radix import ranks
from tests.oracle import assert_same

DOCS = "doc_id: long, text: string, lang: string, source: string, n: long, rank: string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up words in texts of 0 to 4,000 words, with nulls, repeats and odd characters."""
    draw = random.Random(7)
    words = [a + b for a in ("ba", "de", "fi", "Go", "lu", "mé") for b in ("ron", "tal", "mis7", "ver", "quo")]
    made = [" ".join(draw.choices(words, range(1, 31), k=draw.choice((3, 30, 200)))) for _ in range(150)]
    return [None, "", " \n\t", "one", "\x00 a b 😀 É", made[0], made[0], " ".join(draw.choices(words, k=4000)), "w" * 5000 + " x", *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 9 == 0 else f"l{k % 2}", None if k % 7 == 3 else f"s{k % 3}", k, "own column") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[7], "rare", "alone", 0, None), rows[5]], DOCS).repartition(3)


def write_table(docs, scratch, name="documents"):
    docs.write.parquet(f"{scratch}/{name}.parquet")


def test_divergence_equals_sql(spark, docs, scratch, odd):
    write_table(docs.coalesce(1), scratch)
    assert_same(document_divergence(spark, scratch), scratch, DOCUMENT_DIVERGENCE_SQL)
    assert_same(document_divergence(spark, odd), odd, DOCUMENT_DIVERGENCE_SQL)


def test_divergence_separates_terms_with_one_digest(docs):
    wanted = sorted(source_divergence(docs, min_docs=2).collect())
    few = source_divergence(docs, min_docs=2, digest=lambda term: F.pmod(F.xxhash64(term), F.lit(5)))
    assert sorted(few.collect()) == wanted and len(wanted) > 50


def test_divergence_without_kept_terms_or_rows(docs):
    found = source_divergence(docs, min_docs=10_000).collect()
    assert {(r.part, r.value) for r in found} == {("pair", 0)}
    assert source_divergence(docs.limit(0)).count() == 0


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_resampling_equals_plain_python(spark, docs, texts):
    target = spark.createDataFrame([(t,) for t in texts[20:30]] + [(None,)], "text: string")
    rows, asked = [(r.doc_id, *features(r.text)) for r in docs.collect()], [features(r.text)[1] for r in target.collect()]

    def counts(lists):
        return collections.Counter(zlib.crc32(f.encode()) % 10_000 for fs in lists for f in fs)

    s, t = counts(r[2] for r in rows), counts(asked)
    total = [sum(c.values()) + 10_000 for c in (s, t)]
    wanted = []
    for key, n, found in rows:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total[0] / ((s[b] + 1) * total[1]))) for b in (zlib.crc32(f.encode()) % 10_000 for f in found))
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        wanted.append((key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n >= 20))
    best = sorted((r for r in wanted if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    found = resample(docs, target, percent=30).collect()
    assert collections.Counter(r[:4] for r in found) == collections.Counter(r[:4] for r in wanted)
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, 30 * len(best) // 100 + 1))
    assert [r[:4] for r in drawn] == [r[:4] for r in best[:len(drawn)]]
    assert resample(docs.limit(0), target).count() == resample(docs.limit(0), target.limit(0)).count() == 0


def test_radix_ranks_follow_all_keys(spark):
    rows = spark.range(5000).select(((F.col("id") * 7919) % 100 - 50).alias("a"), (F.col("id") * 104_729 % 1_000_003 * 10**9).alias("b"))
    found = sorted(ranks(rows, [F.col("a"), -F.col("b")]).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == list(range(1, 5001))
    assert [(r.a, r.b) for r in found] == sorted(((r.a, r.b) for r in found), key=lambda r: (r[0], -r[1]))


# Made-up addresses and numbers; none belongs to a person.
PRIVATE = ["a.b@mail.example.com", "@@x@y.zz@w.v", "10.0.0.255", "1.2.3.256", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
           "+12", "529.982.247-25", "12.5", "é", "\n", "write", "7", "-", "."]
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plainly(text):
    def holds(kind, match):
        number = re.sub("[^0-9]", "", match)
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")), "phone": 9 <= len(number) <= 15,
                "card": 13 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0}[kind]
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if holds(k, m[0])]


def test_personal_data_keeps_the_base_patterns(spark, scratch):
    draw = random.Random(11)
    made = ["".join(x + draw.choice(("", " ")) for x in draw.choices(PRIVATE, k=draw.randrange(12))) for _ in range(3000)] + [None]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id: long, text: string")
    for r in personal_data(rows).collect():
        assert [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in BASE_NAMES] == plainly(r.text or "")
    write_table(rows, scratch)
    for r in document_personal_data(spark, scratch).collect():
        base = ",".join(f"{k}:{a}:{b}" for k, a, b in plainly(made[r.doc_id] or ""))
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest() and r.spans.startswith(base)
    assert personal_data(rows.limit(0)).count() == 0


def test_checksums_and_context_decide():
    def kinds(text):
        return [s["kind"] for s in find(text)]

    # Made-up numbers with and without valid check digits.
    assert kinds("DE89 3704 0044 0532 0130 00 THE END") == ["iban"] and kinds("DE88 3704 0044 0532 0130 00") == []
    assert kinds("529.982.247-25") == ["cpf"] and kinds("529.982.247-26 111.111.111-11") == []
    assert kinds("call (555) 010-1234") == ["local_phone"] and kinds("row (555) 010-1234") == []
    assert kinds("SSN 123-45-6789") == ["ssn"] and kinds("part 123-45-6789") == []


@pytest.mark.parametrize("text", ["a" * 10**6, "1" * 10**6, "a@" * 500_000, "@a." * 300_000, "+1" + " " * 10**6, "A1" * 500_000])
def test_long_texts_take_little_time(text):
    assert find(text) == []


def test_resampling_query_covers_the_table(spark, odd):
    found = document_resampling(spark, odd)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert found.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
