import hashlib
import re

from pyspark.sql import functions as F

from basketry.llm.personal_data import find_personal_data, redact, train_secrets, document_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    """The same patterns by Python's regular expressions."""
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(spans))


# All personal data and credentials here are made up for the test.
ODD = [
    "", None, "a@b.c.d_e@f.gh", "mail me: x.y+z@mail.example.com.", "@@ a@b @c.d", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.002.003.0004",
    "4111 1111 1111 1111 then 4111-1111-1111-1112", "+1 (988) 555-2485 3 apples, +12, +123456789", "é😀 4111111111111111 é a@b.c",
    "1 2 3 4 5 6 7 8 9 0 1 2 3", "9" * 5000, "a" * 5000 + "@", "x@" + "a." * 3000 + "b", "5 " * 3000, "+" * 50 + "1" * 10,
]


def test_matches_plain_patterns(spark, data_root):
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(table, train_secrets(table)).collect()
    kinds = [*PATTERNS]
    for row in found:
        base = ",".join(f"{kinds[s.kind]}:{s.start}:{s.end}" for s in row.spans if s.kind < 4)
        assert base == plain_spans(row.text or ""), row.text


def plain_redaction(text, spans):
    names, out, at = ["<EMAIL>", "<IP>", "<CARD>", "<PHONE>", "<SECRET>"], "", 0
    for s in spans:
        if s.start >= at:
            out += text[at:s.start] + names[s.kind]
        at = max(at, s.end)
    return out + text[at:]


def test_long_texts_are_searched_in_parts(spark):
    """Texts of many parts have the spans of whole texts, wherever the cuts fall, and are redacted the same."""
    # All personal data here is made up for the test.
    items = ["4111 1111 1111 1111", "+1 (988) 555-2485", "10.0.0.1", "é😀 word", "a.b+c@mail.example.com", "password=\n  hunter2{}", "+4111111111111111@a.b", "5"]
    gaps = [" ", "\n", ", ", " - ", "\t", ": ", " words between "]
    texts = ["".join(items[(i * i + k) % len(items)].format(i) + gaps[(i + i // 7 * k) % len(gaps)] for i in range(1500)) for k in range(12)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(table, train_secrets(table)).cache()
    clean = {r.doc_id: r.text for r in redact(found).collect()}
    secrets = 0
    for row in found.collect():
        assert ",".join(f"{[*PATTERNS][s.kind]}:{s.start}:{s.end}" for s in row.spans if s.kind < 4) == plain_spans(row.text)
        assert clean[row.doc_id] == plain_redaction(row.text, row.spans)
        words = [row.text[s.start:s.end] for s in row.spans if s.kind == 4]
        secrets += len(words)
        assert len([w for w in words if w.startswith("hunter2")]) == row.text.count("password=\n  hunter2")
    assert secrets
    found.unpersist()


def test_credentials_are_added_and_redacted(spark):
    rows = [(i, f"word password=5aaa9ac60b{i:04d}e74b24b, then plainwordswithoutnumbers and building-12-b, a@b.cd", 0) for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    clean = redact(find_personal_data(table, train_secrets(table))).collect()
    assert {r.text for r in clean} == {"word password=<SECRET>, then plainwordswithoutnumbers and building-12-b, <EMAIL>"}
    assert {r.n_chars for r in clean} == {len(clean[0].text)}


def test_credentials_with_long_names_or_short_values(spark):
    # These credentials are made up for the test.
    lines = ["client_secret=9f8e7d6c5b4a{i:04d}", "access_token: 'Zx81kQ77vbN2{i:04d}'", "aws_secret_access_key = q1W2e3R4t5Y6u7I8{i:04d}",
             "password=Summer24", "db_password: correcthorse", "password = hunter"]
    others = ["session_number = 1234567{i:04d}", "building-12-b{i:04d}", "key: important", "name=Summer24"]
    rows = [(10 * i + k, f"see {line.format(i=i)} end") for i in range(20) for k, line in enumerate(lines + others)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(find_personal_data(table, train_secrets(table))).collect()}
    assert {clean[i] for i in clean if i % 10 < len(lines)} == {
        "see client_secret=<SECRET> end", "see access_token: '<SECRET>' end", "see aws_secret_access_key = <SECRET> end",
        "see password=<SECRET> end", "see db_password: <SECRET> end", "see password = <SECRET> end"}
    assert all(clean[i] == text for i, text in rows if i % 10 >= len(lines))


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string, spans string")
    assert find_personal_data(table, train_secrets(table)).count() == 0


def test_digest_of_no_spans(spark, tiny_dir):
    rows = document_personal_data(spark, tiny_dir).where(F.col("spans") == "").collect()
    assert {r.base_sha256 for r in rows} == {hashlib.sha256(b"").hexdigest()}
