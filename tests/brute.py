"""Plain-Python statement of the message rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import re

DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
DATETIME_RE = re.compile(
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.]([0-9]{1,9}))?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)

REQUIRED = {
    "order": ["order_id", "customer_id", "order_date", "status", "total_amount", "items", "shipping_address"],
    "item": ["product_id", "product_name", "quantity", "price"],
    "shipping_address": ["street", "city", "country"],
    "inventory": ["inventory_id", "product_id", "warehouse_id", "quantity_change", "reason", "timestamp"],
    "user_activity": ["user_id", "activity_type", "ip_address", "user_agent", "timestamp", "metadata"],
    "metadata": ["session_id", "platform"],
}


def _reject_constant(_):
    raise ValueError("not strict JSON")


def decode(data: bytes):
    """Return (malformed, object)."""
    try:
        text = data.decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return True, None
    if not isinstance(obj, dict):
        return True, None
    return False, obj


def parse_instant(text):
    m = DATETIME_RE.match(text)
    if not m:
        return None
    day, hh, mm, ss, frac, zone = m.groups()
    try:
        base = dt.datetime.strptime(f"{day} {hh}:{mm}:{ss or '00'}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    micros = int(((frac or "") + "000000")[:6])
    base = base.replace(microsecond=micros)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        hours, minutes = int(digits[:2]), int(digits[2:4] or 0)
        base = base - sign * dt.timedelta(hours=hours, minutes=minutes)
    return base.replace(tzinfo=dt.timezone.utc)


def parse_date(text):
    if DATE_RE.match(text):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    instant = parse_instant(text)
    return None if instant is None else instant.date()


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def reason(obj, event_type):
    """First failing rule for a routed event, or None."""
    ev = obj
    if event_type == "order":
        items, addr = ev.get("items"), ev.get("shipping_address")
        missing = any(k not in ev for k in REQUIRED["order"])
        if isinstance(items, list):
            missing |= any(isinstance(e, dict) and any(k not in e for k in REQUIRED["item"]) for e in items)
        if isinstance(addr, dict):
            missing |= any(k not in addr for k in REQUIRED["shipping_address"])
        if missing:
            return "missing_key"
        if not isinstance(items, list) or any(not isinstance(e, dict) for e in items) or not isinstance(addr, dict):
            return "bad_shape"
        bad = ev["total_amount"] is not None and not _is_num(ev["total_amount"])
        od = ev["order_date"]
        bad |= od is not None and (not isinstance(od, str) or parse_date(od) is None)
        for e in items:
            bad |= e["quantity"] is not None and not _is_int(e["quantity"])
            bad |= e["price"] is not None and not _is_num(e["price"])
        return "bad_type" if bad else None
    if event_type == "inventory":
        if any(k not in ev for k in REQUIRED["inventory"]):
            return "missing_key"
        qc, ts = ev["quantity_change"], ev["timestamp"]
        bad = qc is not None and not _is_int(qc)
        bad |= ts is not None and (not isinstance(ts, str) or parse_instant(ts) is None)
        return "bad_type" if bad else None
    meta = ev.get("metadata")
    missing = any(k not in ev for k in REQUIRED["user_activity"])
    if isinstance(meta, dict):
        missing |= any(k not in meta for k in REQUIRED["metadata"])
    if missing:
        return "missing_key"
    if not isinstance(meta, dict):
        return "bad_shape"
    ts = ev["timestamp"]
    if ts is not None and (not isinstance(ts, str) or parse_instant(ts) is None):
        return "bad_type"
    return None


def classify(data: bytes):
    """Return (outcome, event_type, object) for one payload."""
    malformed, obj = decode(data)
    if malformed:
        return "rejected_malformed", None, None
    et = obj.get("event_type")
    et = et if isinstance(et, str) else None
    if et not in ("order", "inventory", "user_activity"):
        return "dropped", et, obj
    r = reason(obj, et)
    if r:
        return f"rejected_{r}", et, obj
    return f"accepted_{et}", et, obj


def dedupe(rows):
    """rows of (message_id, publish_time, ordering_key, delivery_attempt, data) -> dict of
    message_id -> (publish_time, ordering_key, data, deliveries, max_attempt)."""
    out = {}
    for mid, pt, key, attempt, data in rows:
        out.setdefault(mid, []).append((pt, bytes(data), key, attempt))
    result = {}
    for mid, copies in out.items():
        pt, data, key, _ = min(copies, key=lambda c: (c[0], c[1], c[2] is not None, c[2] or ""))
        attempts = [c[3] for c in copies if c[3] is not None]
        result[mid] = (pt, key, data, len(copies), max(attempts) if attempts else None)
    return result


def uuid_from_text(text: str) -> str:
    import hashlib

    h = hashlib.sha256(text.encode("utf-8")).hexdigest()
    variant = "89ab"[int(h[16], 16) % 4]
    return f"{h[0:8]}-{h[8:12]}-8{h[13:16]}-{variant}{h[17:20]}-{h[20:32]}"


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def _float(v):
    return None if v is None else float(v)


def source_file(kind: str, load_time: dt.datetime) -> str:
    millis = int(load_time.timestamp() * 1000) % 10000
    return f"{kind}_{load_time.strftime('%Y%m%d%H%M%S')}{millis:04d}"


def records(message_id: str, obj: dict, event_type: str, load_time: dt.datetime):
    """Expected (kind, position, row dict) records of one accepted message."""
    lineage = {
        "source_file": source_file(event_type, load_time),
        "batch_id": uuid_from_text(f"batch|{message_id}"),
        "load_timestamp": load_time,
    }
    out = []
    if event_type == "order":
        od = obj["order_date"]
        out.append(("order", 0, {
            "order_id": _text(obj["order_id"]), "customer_id": _text(obj["customer_id"]),
            "order_date": None if od is None else parse_date(od), "status": _text(obj["status"]),
            "total_amount": _float(obj["total_amount"]), **lineage}))
        for pos, e in enumerate(obj["items"]):
            out.append(("item", pos, {
                "item_id": uuid_from_text(f"item|{message_id}|{pos}"), "product_id": _text(e["product_id"]),
                "product_name": _text(e["product_name"]), "order_id": _text(obj["order_id"]),
                "quantity": e["quantity"], "price": _float(e["price"]), **lineage}))
        a = obj["shipping_address"]
        out.append(("shipping_address", 0, {
            "shipping_address_id": uuid_from_text(f"shipping_address|{message_id}|0"),
            "order_id": _text(obj["order_id"]), "street": _text(a["street"]), "city": _text(a["city"]),
            "country": _text(a["country"]), **lineage}))
    elif event_type == "inventory":
        ts = obj["timestamp"]
        out.append(("inventory", 0, {
            "inventory_id": _text(obj["inventory_id"]), "product_id": _text(obj["product_id"]),
            "warehouse_id": _text(obj["warehouse_id"]), "quantity_change": obj["quantity_change"],
            "reason": _text(obj["reason"]), "timestamp": None if ts is None else parse_instant(ts), **lineage}))
    else:
        ts = obj["timestamp"]
        m = obj["metadata"]
        out.append(("user_activity", 0, {
            "user_activity_id": uuid_from_text(f"user_activity|{message_id}|0"), "user_id": _text(obj["user_id"]),
            "activity_type": _text(obj["activity_type"]), "ip_address": _text(obj["ip_address"]),
            "user_agent": _text(obj["user_agent"]), "timestamp": None if ts is None else parse_instant(ts),
            "session_id": _text(m["session_id"]), "platform": _text(m["platform"]), **lineage}))
    return out
