"""Edge-case input tables covering ties, boundary values, hot keys and malformed records.

All data is synthetic, including the deliberately corrupted lines.
"""

import random
from datetime import datetime, timedelta

from tests.builders import time_at, line

PAGES = [
    "/",
    "/a/",
    "/a/x.html",
    "/a/X.html",
    "/b/",
    "/b/é.html",
    "/b/～.html",
    "/b/😀.html",
]
OTHER_PATHS = [
    "/logo.PNG",
    "/doc.pdf",
    "/doc.PDF",
    "/doc.pdf?v=2",
    "/a/b.tar.gz",
    "/a.b/c",
    "/a//b/../c.",
    "relative.html",
    "http://other.example/a/",
    "?only=query",
    "/?",
    "/a/?next=/b/c.gif",
    "*",
    "/s?q=a+b&&q=a%20b&q",
    "/s?q=100%&r=%zz+x&t=%+1",
    "/s?q=%C3%A9&r=%C3+&t=%EF%BF%BD&u=%2541",
    "/s?=v&k=a=b?c",
    "/s?q=%ED%A0%80&r=%c0%af&t=é%A9",
    '/s?q="x"',
    "/\xa0",
    "/İ/K.HTML",
]
HOSTS = [
    "a.example",
    "A.Example",
    "É.example",
    "b.co.example.",
    "localhost",
    "-",
    ".",
    "a..b",
    "::1",
    "10.0.0.1",
    "010.0.0.001",
    "10.0.0.255",
    "10.0.1.0",
    "10.0.0.256",
    "0.0.0.0",
    "1.2.3",
    "255.255.255.255",
    "192.0.2.7",
    "١.٢.٣.٤",
]
STATUSES = [200] * 8 + [404] * 3 + [304, 206, 302, 403, 500, 503, 599, 600, 199, 399, 0]
GAPS = [0] * 5 + [
    1,
    2,
    5,
    20,
    59,
    60,
    61,
    300,
    301,
    1799,
    1800,
    1801,
    3600,
    3601,
    86400,
]
LOG_FILES = ["a.log", "B.log", "_c.log", ".d", "e f+g%20.log", "h/i=j.gz", "é[1]*.log"]

MALFORMED_LINES = [
    None,
    "",
    " ",
    "junk",
    "junk 42",
    line()[:30],
    line().removesuffix(" 100"),
    line() + " ",
    line() + "\n",
    line() + "\N{LINE SEPARATOR}",
    line() + "    \t",
    " " + line(status=404),
    line() + line(path="/fused", status=404, size="-"),
    line().replace(" ", "\t"),
    line().replace(" ", "\x0b"),
    line().replace(" ", "   "),
    line().replace(" HTTP/1.1", ""),
    line(status=404).replace("GET / HTTP/1.1", "-"),
    line(path="/a b", status=404),
    line(path="/a\r\nb"),
    line(path="-"),
    line() + ' "http://from.example/" "Agent/1 (x; y)"',
    line() + ' "" "-" ',
    line(path='/x" 200 5 "y'),
    line(status='404 "', size=7),
    line(status="2x0"),
    line(status="0404", size="007"),
    line(status=2**31, size=2**63),
    line(size=2**40),
    line(status=418, size=2**55 + 1),
    line(size="٣"),
    line(offset="+0530"),
    line(offset="+9999"),
    line(offset=""),
    line(status=404).replace("Mar", "MAR"),
    line().replace("04/Mar", "30/Feb"),
    line().replace("04/Mar/2024", "29/Feb/1500"),
    line().replace("2024", "0000"),
    line().replace("09:00:00", "24:00:00"),
    line().replace("09:00:00", "09:60:00"),
    line().replace("09:00:00", "09:00:60"),
    line(time=datetime(1, 1, 2)),
    line(time=datetime(1582, 10, 10, 12)),
    line(time=datetime(1969, 12, 31, 23, 59, 59), status=404),
    line(time=datetime(1970, 1, 1, 0, 0, 1)),
    line(time=datetime(2024, 3, 10, 2, 30), status=404),
    line(time=datetime(2023, 11, 5, 1, 30)),
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    events = [
        *_make_browsing_traffic(rng),
        *_make_burst_traffic(rng),
        *_make_monitor_traffic(rng),
        *_make_scanner_traffic(),
    ]
    events += [(time_at(), value) for value in MALFORMED_LINES * 2]
    rng.shuffle(events)
    ids = sorted(rng.sample(range(-200_000, 400_000), len(events)))
    lines = [
        (line_id, f"www{rng.randrange(3)}", *row) for line_id, row in zip(ids, events)
    ]
    archive = [
        (line_id, server, rng.choice(LOG_FILES), value if rng.random() < 0.99 else None)
        for line_id, server, _, value in lines
        if rng.random() < 0.95
    ]
    feed = [
        (
            line_id,
            server,
            time + timedelta(seconds=rng.choice([-5, 0.5, 900, 4500, 90000])),
            value,
        )
        for line_id, server, time, value in lines
        if time < time_at(days=3)
    ]
    feed += rng.choices(feed, k=200)
    rng.shuffle(feed)
    return {
        "access_log": archive,
        "log_feed": feed,
        "site_files": _make_site_files(rng),
        "host_labels": _make_host_labels(rng),
        "ip_blocks": _make_ip_blocks(),
    }


def _make_request(rng, host, time):
    path = rng.choice(PAGES if rng.random() < 0.7 else OTHER_PATHS)
    size = rng.choice(["-", 0, 50, 100, 100, rng.randrange(5000)])
    return time, line(host, time, path, rng.choice(STATUSES), size)


def _make_browsing_traffic(rng):
    """Yield requests with gaps around every threshold, plus a proxy whose visit never times out."""
    for host in HOSTS:
        time = time_at(days=rng.choice([-35, -7, 0, 0, 5]))
        for _ in range(70):
            time += timedelta(seconds=rng.choice(GAPS))
            yield _make_request(rng, host, time)
    time = time_at()
    for _ in range(700):
        time += timedelta(seconds=rng.choice([gap for gap in GAPS if gap <= 1800]))
        yield _make_request(rng, "proxy.example", time)


def _make_burst_traffic(rng):
    """Yield hundreds of requests in one second, many of them duplicates of one line."""
    for _ in range(200):
        yield _make_request(rng, "proxy.example", time_at(hours=5))
        yield time_at(hours=5), line("proxy.example", time_at(hours=5), "/a/", 404, "-")


def _make_monitor_traffic(rng):
    """Yield hourly health checks spanning a daylight saving transition."""
    for hour in range(170):
        time = time_at(rng.randrange(2), hours=hour)
        yield time, line(
            "monitor.example", time, "/health", 503 if 40 < hour < 46 else 200
        )


def _make_scanner_traffic():
    """Yield a burst of 404s from scanners chained by shared paths, plus one isolated scanner."""
    for scanner_index in [*range(12), 20]:
        for probe in range(14):
            time = time_at(probe, days=2)
            path = f"/probe/{scanner_index + probe % 2}"
            yield time, line(
                f"scanner{scanner_index * 7 % 23}.example", time, path, 404, "-"
            )


def _make_site_files(rng):
    def sample_timestamp():
        return rng.choice(
            [
                None,
                time_at(hours=5),
                time_at(0.5, hours=5),
                time_at(hours=rng.randrange(-200, 200)),
            ]
        )

    paths = ["/a/"] * 60 + ["/", "/b/", "/doc.pdf", "/a/x.html"] * 3
    paths += ["/logo.png", "/B/É.html", "/unused", "/unused", "/probe/x", "/İ/k.html"]
    rows = [
        (
            path,
            rng.choice(["text/html", None]),
            rng.choice([None, 100, 4000]),
            sample_timestamp(),
            sample_timestamp(),
        )
        for path in paths
    ]
    rows += [
        ("/a/b.tar.gz", None, 9, time_at(days=99), None),
        ("/a.b/c", None, 9, None, time_at(days=-99)),
    ]
    rng.shuffle(rows)
    return [(file_id, *row) for file_id, row in enumerate(rows, start=-5)]


def _make_host_labels(rng):
    hosts = rng.choices([*HOSTS, "a.example ", "absent.example"], k=40)
    return [
        (entry_id, host, rng.choice([True, False, None]), rng.random() < 0.3)
        for entry_id, host in enumerate(hosts)
    ]


def _make_ip_blocks():
    base_ip = 10 * 2**24
    return [
        (7, base_ip, base_ip + 255, "Narrow"),
        (3, base_ip, base_ip + 255, "Narrow twin"),
        (4, base_ip + 1, base_ip + 1, None),
        (5, base_ip - 77, base_ip + 2**20 + 5, "Wide"),
        (6, base_ip + 300, base_ip + 200, "Reversed"),
        (8, -(2**63), 0, "From below"),
        (9, 2**32 - 1, 2**63 - 1, "To above"),
    ]
