"""Plain-Python statements of the text and post rules, used as test oracles."""

from __future__ import annotations

import regex

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85"


def is_ws(ch: str) -> bool:
    return ch in WS or regex.match(r"\p{Z}", ch) is not None


def clean_text(s):
    if s is None:
        return None
    s = s.replace(",", "")
    out, run = [], False
    for ch in s:
        if is_ws(ch):
            if not run:
                out.append(" ")
            run = True
        else:
            out.append(ch)
            run = False
    s = "".join(out).strip(" ")
    s = "".join(ch for ch in s if (ch.isascii() and ch.isalnum()) or is_ws(ch))
    return s.replace("\\n", " ").replace("\n", " ").replace("\\", " ")


def tokens(s):
    s = (s or "").lower()
    runs = regex.findall(r"[\p{L}\p{N}_]+", s)
    return [r for r in runs if not regex.search(r"\p{Nd}", r)]


def cleaned_words(*parts):
    cleaned = [clean_text(p if p is not None else "") or "" for p in parts]
    return tokens(" ".join(cleaned))


def stop_entries(stop_lists_pdf):
    out = []
    for words in stop_lists_pdf["words"]:
        out.extend((words if words is not None else "").split(","))
    return out


def latest(pdf):
    pdf = pdf.sort_values(["post_id", "fetched_at"])
    return pdf.groupby("post_id", as_index=False).tail(1).reset_index(drop=True)
