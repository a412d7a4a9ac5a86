"""Plain-Python statements of the rules, used only to check the Spark jobs."""

from __future__ import annotations

import json
import math

WEIGHTS = {"like": 3, "play": 1, "skip": -1, "dislike": -3}


def decode(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def _reject_constant(name):
    raise ValueError(name)


def load_strict(text):
    """Strict JSON or a sentinel for invalid text."""
    if text is None:
        return _INVALID
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return _INVALID


_INVALID = object()


def read_object(value, fields):
    """{field: value} under the parsing rules, or all None."""
    obj = load_strict(decode(value))
    if obj is _INVALID or not isinstance(obj, dict):
        return {f: None for f in fields}
    out = {}
    for f, kind in fields.items():
        v = obj.get(f)
        if v is None or isinstance(v, bool):
            out[f] = None
        elif kind == "str":
            out[f] = v if isinstance(v, str) else (str(v) if isinstance(v, int) else
                                                   (repr(v) if isinstance(v, float) else None))
        elif kind == "int":
            out[f] = v if isinstance(v, int) and -2**31 <= v < 2**31 else None
        elif kind == "long":
            out[f] = v if isinstance(v, int) and -2**63 <= v < 2**63 else None
        elif kind == "float":
            out[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return out


PLAYER_FIELDS = {"user_id": "str", "track_id": "int", "track_name": "str", "artist_name": "str",
                 "album_title": "str", "track_length_ms": "int", "unit_price": "float",
                 "action_type": "str", "timestamp": "str"}


def history_picks(events, catalog, min_count=10):
    """Brute-force rule after every event.

    events: iterable of (user_id, partition, offset, artist_name, track_id, action_type)
    catalog: iterable of (track_id, artist_name, unit_price)
    Returns {(user, n): (track_id, artist_name, score)}.
    """
    tracks_by_artist = {}
    for tid, artist, price in catalog:
        if artist is None:
            continue
        tracks_by_artist.setdefault(artist, []).append((price, tid))
    for artist, lst in tracks_by_artist.items():
        lst.sort(key=lambda pt: (0 if pt[0] is None else 1, -(pt[0] or 0), pt[1]))
    by_user = {}
    for u, p, o, a, t, act in events:
        if u is None:
            continue
        by_user.setdefault(u, []).append((p, o, a, t, act))
    picks = {}
    for u, evs in by_user.items():
        evs.sort()
        scores, first, seen = {}, {}, set()
        for n, (_p, _o, a, t, act) in enumerate(evs, start=1):
            if a is not None:
                scores[a] = scores.get(a, 0) + WEIGHTS.get(act, 0)
                first.setdefault(a, n)
            if t is not None:
                seen.add(t)
            if n < min_count:
                continue
            order = sorted((a for a in scores if scores[a] > 0), key=lambda a: (-scores[a], first[a]))
            for a in order:
                pick = next((tid for _pr, tid in tracks_by_artist.get(a, []) if tid not in seen), None)
                if pick is not None:
                    picks[(u, n)] = (pick, a, scores[a])
                    break
    return picks


def cents_mean(prices):
    cents = [int(round(p * 100)) for p in prices if p is not None and not math.isnan(p)]
    if not cents:
        return None
    q, r = divmod(2 * sum(cents) + len(cents), 2 * len(cents))
    return q / 100
