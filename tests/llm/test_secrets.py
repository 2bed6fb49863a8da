"""Secret scans against the plain patterns on random texts, and their time on a text full of secrets."""

from __future__ import annotations

import hashlib
import random
import re
import time

from sandgrid.llm.secrets import find_secrets, scan_secrets

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


def _plain(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of the secrets of known form, each kind searched by itself."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(start, ("assign", "access", "hex")[kind], end) for start, kind, end in sorted(found)]


def _made_up_text(rnd: random.Random) -> str:
    # Made-up credentials for the test.
    parts = ["password", "Secret", "api_key", "APIKEY", "token", '"', "'", " ", ": ", "=", "AKIA", "é", "\n", "_", "/", "plain words "]
    parts += ["".join(rnd.choices(letters, k=rnd.randint(1, 24))) for letters in ("0123456789abcdef", "ABCXYZ0189", "abcXYZ019+/=.-") for _ in range(5)]
    return "".join(rnd.choices(parts, k=rnd.randint(0, 120)))


def test_secrets_of_known_form_match_the_plain_patterns(spark):
    rnd = random.Random(6)
    texts = [None, "", *(_made_up_text(rnd) for _ in range(600))]
    rows = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts) and sum(r.n_assign for r in rows) > 50 and sum(r.n_access for r in rows) > 50
    for row in rows:
        base = _plain(texts[row.doc_id] or "")
        kinds = [kind for _, kind, _ in base]
        assert [row.n_assign, row.n_access, row.n_hex] == [kinds.count(kind) for kind in ("assign", "access", "hex")]
        spans = [f"{kind}:{start}:{end}" for start, kind, end in base]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) | {""}


def test_time_grows_with_the_text_and_not_with_its_square():
    def seconds(hashes: int) -> float:
        text = " ".join(hashlib.sha256(str(k).encode()).hexdigest() for k in range(hashes))
        start = time.process_time()
        assert len([span for span in find_secrets(text) if span[1] == 2]) == hashes
        return time.process_time() - start

    assert seconds(100_000) < 10
