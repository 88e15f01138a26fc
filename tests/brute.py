"""Plain-Python restatements of the stateful rules, used as references in tests."""

from __future__ import annotations

import datetime as dt
import hashlib

TS_FMT = "%Y-%m-%d %H:%M:%S.%f"


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def version_key(id_: str, ts: dt.datetime) -> str:
    return md5(f"{id_} - {ts.strftime(TS_FMT)}")


SENTINEL = {"id": "unknown_model", "model_sk": md5("unknown_model"), "provider": "unknown_provider",
            "is_active": False, "updated_at": dt.datetime(1900, 1, 1),
            "_extracted_at": dt.datetime(1900, 1, 1, 0, 0, 1)}


def stage(row: dict) -> dict:
    u = row["updated_at"] if row["updated_at"] is not None else row["_extracted_at"]
    return {"id": row["id"], "model_sk": version_key(row["id"], u),
            "provider": row["provider"] if row["provider"] is not None else row["id"],
            "is_active": bool(row["is_active"]) if row["is_active"] is not None else False,
            "updated_at": u,
            "prompt_price_per_1k": row["prompt_price_per_1k"] or 0,
            "completion_price_per_1k": row["completion_price_per_1k"] or 0,
            "_extracted_at": row["_extracted_at"]}


def replay_history(rows: list[dict], history: list[dict] | None = None) -> list[dict]:
    """Apply each sync in time order, one at a time, by the type-2 rules."""
    versions = [dict(v) for v in (history or [])]
    syncs: dict = {}
    for r in rows:
        syncs.setdefault(r["_extracted_at"], []).append(r)
    for t in sorted(syncs):
        staged = [stage(r) for r in syncs[t]]
        s = dict(SENTINEL, prompt_price_per_1k=0, completion_price_per_1k=0)
        staged.append(s)
        present = {x["id"]: x for x in staged}
        for id_, x in present.items():
            mine = [v for v in versions if v["id"] == id_]
            open_ = [v for v in mine if v["valid_to"] is None]
            if not open_:
                closed = [v["valid_to"] for v in mine]
                if closed:
                    vf = max(x["updated_at"], max(closed))
                    versions.append(dict(x, model_sk=version_key(id_, vf), valid_from=vf, valid_to=None))
                else:
                    versions.append(dict(x, valid_from=x["updated_at"], valid_to=None))
            else:
                o = open_[0]
                if o["updated_at"] < x["updated_at"]:
                    at = max(x["updated_at"], o["valid_from"])
                    o["valid_to"] = at
                    versions.append(dict(x, valid_from=at, valid_to=None))
        for v in versions:
            if v["valid_to"] is None and v["id"] not in present:
                v["valid_to"] = max(t, v["valid_from"])
    return versions
