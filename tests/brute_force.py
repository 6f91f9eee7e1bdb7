"""Plain-Python versions of the feature rules, for checking the Spark plans.

Everything here runs row by row on pandas/pyarrow data in one process, with an
iterative ellipsoidal distance (Vincenty's inverse formula), so it shares no
code and no method with the library.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

LA = ZoneInfo("America/Los_Angeles")
TYPES = ["CONSTRUCTION", "SPECIAL_EVENT", "INCIDENT", "WEATHER_CONDITION", "ROAD_CONDITION"]
CONDITIONS = ["Thunderstorm", "Drizzle", "Rain", "Snow", "Mist", "Smoke", "Haze", "Dust", "Fog",
              "Sand", "Ash", "Squall", "Tornado", "Clear", "Clouds"]
SEVERITY = {"Minor": 1, "Moderate": 2, "Major": 3, "Severe": 4, "Unknown": 1}


def vincenty_miles(lat1, lon1, lat2, lon2):
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    if lat1 == lat2 and lon1 == lon2:
        return 0.0
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sU1, cU1, sU2, cU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cU2 * sl, cU1 * sU2 - sU1 * cU2 * cl)
        if ss == 0:
            return 0.0
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = math.atan2(ss, cs)
        sa = cU1 * cU2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * sU1 * sU2 / c2a if c2a else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * f * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-15:
            break
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm * c2sm)
                                   - B / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return b * A * (sig - ds) / 1609.344


def reading_epoch(text):
    try:
        local = datetime.strptime(text, "%m/%d/%Y %H:%M:%S")
    except (TypeError, ValueError):
        return None
    return int(local.replace(tzinfo=LA).timestamp())


def iso_epoch(text):
    if text is None:
        return None
    s = text
    if "." in s:
        head, tail = s.split(".", 1)
        i = 0
        while i < len(tail) and tail[i].isdigit():
            i += 1
        s = head + tail[i:]
    if s.endswith("Z"):
        s = s[:-1] + "+00:00"
    try:
        dt = datetime.fromisoformat(s)
    except ValueError:
        return None
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return math.floor(dt.timestamp())


def window_ends(t, size, period):
    """Ends of windows [k*period, k*period + size) holding t."""
    k_hi = t // period
    k_lo = (t - size) // period + 1
    return [k * period + size for k in range(k_lo, k_hi + 1)]


def network(doc_text):
    doc = json.loads(doc_text)
    return doc["segments"], doc["model"]


def _none_low(v):
    return (0, 0.0) if v is None else (1, v)


def calendar(e):
    dt = datetime.fromtimestamp(e, tz=LA)
    return ([1.0 if d == dt.weekday() else 0.0 for d in range(7)]
            + [1.0 if h == dt.hour else 0.0 for h in range(24)])


def segment_features(readings, incidents, weather, segments, start, end, size=900, period=300,
                     feeds="riw"):
    """{(segment_id, e): {"counts": (r, w, i), "vector": [...55], "speed": s}}."""
    lo, hi = (start - size) * 1_000_000, end * 1_000_000
    by_station = defaultdict(list)
    by_city = defaultdict(list)
    for s in segments:
        for st, w in s["station_ids"].items():
            by_station[int(st)].append((s["id"], w))
        by_city[s["city"]].append(s["id"])
    groups = defaultdict(lambda: {"r": [], "w": [], "i": []})

    def add(kind, seg, t, row):
        for e in window_ends(t, size, period):
            if start <= e < end:
                groups[(seg, e)][kind].append(row)

    if "r" in feeds:
        for row in readings:
            if row["publish_time"] is None or not lo <= row["publish_time"] < hi:
                continue
            t = reading_epoch(row["time"])
            if t is None:
                continue
            for seg, _ in by_station.get(row["station_id"], []):
                add("r", seg, t, dict(row, t=t))
    if "w" in feeds:
        for row in weather:
            if row["publish_time"] is None or not lo <= row["publish_time"] < hi:
                continue
            if row["dt"] is None:
                continue
            for seg in by_city.get(row["name"], []):
                add("w", seg, row["dt"], row)
    if "i" in feeds:
        for row in incidents:
            if row["publish_time"] is None or not lo <= row["publish_time"] < hi:
                continue
            t = iso_epoch(row["created"])
            gp = row["geography_point"]
            coords = None if gp is None else gp.get("coordinates")
            if t is None or coords is None or len(coords) != 2 or None in coords:
                continue
            lon, lat = coords
            for s in segments:
                rlat, rlon = s["representative_point"]
                miles = vincenty_miles(lat, lon, rlat, rlon)
                if miles <= 10.0:
                    add("i", s["id"], t, dict(row, t=t, miles=miles))

    seg_by_id = {s["id"]: s for s in segments}
    out = {}
    for (seg, e), g in groups.items():
        s = seg_by_id[seg]
        best = None
        for row in g["i"]:
            w = SEVERITY.get(row["severity"])
            if w is None or row["event_type"] not in TYPES:
                continue
            score = w * (math.exp(-(e - row["t"]) / 1800) + math.exp(-row["miles"] / 5))
            key = (score, row["event_type"])
            if best is None or key > best:
                best = key
        inc = ([0.0] * 5 + [1.0, 0.0] if best is None else
               [1.0 if best[1] == v else 0.0 for v in TYPES] + [0.0, best[0]])
        travel = 0.0
        for st, w in s["station_ids"].items():
            rows = [r for r in g["r"] if r["station_id"] == int(st)]
            speed = None
            if rows:
                latest = max(rows, key=lambda r: (r["t"], r["publish_time"],
                                                  _none_low(r["average_speed"])))
                speed = latest["average_speed"]
            travel += w / (60.0 if speed is None or speed == 0 else speed)
        speed = (s["end_postmile"] - s["start_postmile"]) / travel
        valid = [r for r in g["w"] if r["weather"] and r["weather"][0]["main"] in CONDITIONS]
        if valid:
            latest = max(valid, key=lambda r: (r["dt"], r["publish_time"], r["weather"][0]["main"],
                                               _none_low(r["visibility"])))
            cond = latest["weather"][0]["main"]
            vis = 10000.0 if latest["visibility"] is None else float(latest["visibility"])
        else:
            cond, vis = "Clear", 10000.0
        wea = [1.0 if cond == c else 0.0 for c in CONDITIONS] + [vis]
        out[(seg, e)] = {"counts": (len(g["r"]), len(g["w"]), len(g["i"])),
                         "vector": inc + [speed] + wea + calendar(e), "speed": speed,
                         "incident": best}
    return out


def incident_matches(incidents, segments, radius=10.0):
    """{(segment_id, message_id-or-row-index): miles} for every pair within the radius."""
    out = []
    for row in incidents:
        gp = row["geography_point"]
        coords = None if gp is None else gp.get("coordinates")
        if coords is None or len(coords) != 2 or None in coords:
            continue
        lon, lat = coords
        if not (-90 <= lat <= 90 and -180 <= lon <= 180):
            continue
        for s in segments:
            rlat, rlon = s["representative_point"]
            miles = vincenty_miles(lat, lon, rlat, rlon)
            if miles <= radius:
                out.append((s["id"], row["message_id"], miles))
    return out


def station_speeds(readings, segments, start, end, windows, size=900, period=300):
    """{(segment_id, e, station_id): (speed, imputed)} for the given segment windows."""
    lo, hi = (start - size) * 1_000_000, end * 1_000_000
    latest = {}
    for row in readings:
        if row["publish_time"] is None or not lo <= row["publish_time"] < hi:
            continue
        t = reading_epoch(row["time"])
        if t is None:
            continue
        for e in window_ends(t, size, period):
            k = (row["station_id"], e)
            key = (t, row["publish_time"], _none_low(row["average_speed"]))
            if k not in latest or key > latest[k][0]:
                latest[k] = (key, row["average_speed"])
    out = {}
    by_id = {s["id"]: s for s in segments}
    for seg, e in windows:
        for st in by_id[seg]["station_ids"]:
            got = latest.get((int(st), e))
            speed = None if got is None else got[1]
            imputed = speed is None or speed == 0
            out[(seg, e, int(st))] = (60.0 if imputed else speed, imputed)
    return out
