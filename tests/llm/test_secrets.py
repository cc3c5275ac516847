"""All credentials here are made up for the tests."""
import base64
import gzip
import hashlib
import re
from urllib.parse import quote

import zstandard

from orderwright.llm import secrets
from orderwright.llm.secrets import Layer, _unescape, find_secrets, scan_text

KEY = "AKIA" + "ABCDEFGH12345678"


def test_plain_findings():
    text = f"é Password = 'hunter2!' token:abc {KEY} api-key=zzzzzzz apikey:'a/b.c=d' " + "0f" * 12
    found = [(k, text[a:b], p) for k, a, b, p in scan_text(text)]
    assert found == [("assign", "Password = 'hunter2", ""), ("access", KEY, ""),
                     ("assign", "apikey:'a/b.c=d", ""), ("hex", "0f" * 12, "")]
    assert scan_text("secret=token:abcdefgh") == []  # the short match uses up its text


def test_nested_layers_map_to_the_text():
    inner = f"x secret={'q' * 9} {KEY}"
    wrapped = {
        "escape/": quote(inner, safe=""),
        "base64/": base64.b64encode(inner.encode()).decode(),
        "base64/compressed/": base64.b64encode(gzip.compress(inner.encode())).decode(),
        "base64/base64/compressed/": base64.b64encode(base64.b64encode(
            zstandard.compress(inner.encode()))).decode(),
        "escape/base64/": "".join(f"\\u{ord(c):04x}" for c in base64.b64encode(inner.encode()).decode()),
    }
    for path, token in wrapped.items():
        text = f"öö {token} end"
        found = scan_text(text)
        assert {x[0] for x in found} == {"assign", "access"}
        assert any(x[3] == path for x in found)
        assert all(3 <= a < b <= 3 + len(token) for _, a, b, _ in found)
    text = "a secret%3Dabcdef%20b"
    assert [text[a:b] for _, a, b, _ in scan_text(text)] == ["secret%3Dabcdef"]


def test_deeply_nested_escapes():
    secret = "secret=abcdefgh"
    for opening in ("%" + "25" * 500_000 + "3D", "\\u005cx3D", "%2%353D", "%" + "5Cx25" * 100_000 + "3D"):
        text = "é " + secret.replace("=", opening) + " end"
        assert ("assign", 2, len(text) - 4) in [x[:3] for x in scan_text(text)]
    text = "%25C3%25A9 %F0%9F%98%80 \\ud83d\\ude00 %FF \\ud83d " + secret.replace("=", "%3d")
    assert [text[a:b] for _, a, b, _ in scan_text(text)] == ["secret%3dabcdefgh"]
    assert _unescape(Layer(text, range(len(text)), range(1, len(text) + 1))).text[:7] == "é \U0001f600 \U0001f600 \ufffd"


def test_wrapped_base64_is_one_payload():
    inner = "".join(f"line {i} of some text\n" for i in range(9)) + f"secret={'q' * 90} {KEY} end"
    for data, path in ((inner.encode(), "base64/"), (gzip.compress(inner.encode()), "base64/compressed/")):
        for end in ("\n", "\r\n", "\n  "):
            token = end.join(re.findall(".{1,64}", base64.b64encode(data).decode()))
            for after in ("\nThanks\n", " end", "\n-----END X-----"):
                text = f"öö\n{token}{after}"
                found = scan_text(text)
                assert [(k, p) for k, _, _, p in found] == [("assign", path), ("access", path)]
                assert all(3 <= a < b <= 3 + len(token) for _, a, b, _ in found)
                if path == "base64/":
                    a, b = found[0][1:3]
                    joined = re.sub(r"\s", "", text[a:b])
                    assert f"secret={'q' * 90}".encode() in base64.b64decode(joined)


def test_bombs_are_reported(monkeypatch):
    monkeypatch.setattr(secrets, "MOST_UNPACKED", 1000)
    token = base64.b64encode(gzip.compress(b"a" * 5000)).decode()
    assert scan_text("x " + token) == [("bomb", 2, 2 + len(token), "base64/")]


def test_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "token=abcdef " * 20_000, 0), (3, "x", 0)],
                                 "doc_id long, text string, found int")
    found = sorted((r.doc_id, len(r.found)) for r in find_secrets(docs).collect())
    assert found == [(1, 0), (2, 0), (3, 0), (3, 20_000)]
    assert find_secrets(docs.limit(0)).count() == 0


def test_report(spark, sf001):
    base = {k: re.compile(p, f) for k, p, f in (
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        ("access", r"()(AKIA[A-Z0-9]+)", 0), ("hex", r"()([0-9a-f]+)", 0))}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = secrets.secret_report(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}")
                 for i, (kind, least) in enumerate((("assign", 6), ("access", 20), ("hex", 24)))
                 for m in base[kind].finditer(texts[r.doc_id] or "") if len(m[2]) >= least]
        listed = ",".join(s for *_, s in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len(spans)
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))
