"""Synthetic tables covering the edge cases that the schemas allow.

Values are sampled from short lists, so ties and duplicates are common and the first entry of a
list is a hot key. Timestamps fall on, or one microsecond either side of, the jobs' time boundaries.
"""

import json
import random

from tests.payloads import EDGE_CASE_PAYLOADS, as_text
from tests.support import at, record, make_observation

IDS = ["hot", "", "HOT", "x", *(f"p{i}" for i in range(250))]
# The last two values sort differently by code point and by UTF-16 code unit.
AUTHORS = ["bot", None, "", "ann", "Ann", *(f"user{i}" for i in range(12)), "～", "😀"]
CHANNELS = [
    "politics",
    None,
    "Politics",
    "politics ",
    "",
    "news",
    "art",
    "unlisted",
    "～",
    "😀",
]
TITLES = [
    "Big news today",
    " big  NEWS\ttoday\n",
    None,
    "",
    " \t\r\n",
    " ",
    "Ünï cödé 42 42, naïve—ДА 😀",
    'a "quote", a \\ and it\'s a \x00\x08\x0c\x7f ',
    "long words " * 600 + "end",
    *(f"story {i} of the day" for i in range(8)),
]
SCORES = [1, None, 0, 2, -5, 65_535, 65_536, -70_000, 2**31 - 1, -(2**31)]
DAYS = [0, -42, -15, -14, -8, -7, -1, 1, 7, 14, 20]
SECONDS = [0, 0, 60, 300, 600, 1_200, 1_800, 3_600, 64_800, 86_400]
OFFSET_STEPS = [1, 1, 1, 1, 1, 1, 1, 2, 17, 300, 70_000]
# (topic, partition, starting offset, record count)
PARTITION_SPECS = [
    ("posts", 0, 2**32 - 40, 330),
    ("posts", 1, 0, 120),
    ("posts", 7, 5, 1),
    ("posts_stream", 0, 65_530, 60),
    ("odd/topic=1", 3, 9, 12),
]


class _FixtureRandom(random.Random):
    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def time(self):
        jitter = self.choice([0, 0, 1, -1])
        return at(
            days=self.skewed(DAYS), seconds=self.choice(SECONDS), microseconds=jitter
        )

    def post(self):
        return {
            "id": self.skewed(IDS),
            "title": self.skewed(TITLES),
            "author": self.skewed(AUTHORS),
            "subreddit": self.skewed(CHANNELS),
            "score": self.skewed(SCORES),
            "num_comments": self.choice([0, 0, 0, None, 2**31 - 1]),
        }

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8)


def generate_edge_case_tables(seed=7):
    rng = _FixtureRandom(seed)
    feed = _generate_feed(rng)
    topic_records = _generate_topic_records(rng)
    return {
        "feed_posts": feed,
        "feed_lines": _generate_lines(rng, feed),
        "topic_records": topic_records,
        "delivery_acks": _generate_acks(rng, topic_records),
        "consumer_batches": _generate_batches(rng, topic_records),
        "stored_posts": _documents(rng),
        "removals": _generate_notices(rng),
        "channels": [
            ("politics", "world", 1_000, True),
            ("news", "world", 0, True),
            ("art", None, None, False),
            ("", "unknown", -1, True),
            ("silent", "world", 7, True),
        ],
    }


def _generate_feed(rng):
    feed = []
    for _ in range(450):
        post = rng.post()
        observation = make_observation(post.pop("id"), rng.time(), rng.time(), **post)
        feed.append(
            observation
            | {key: None for key in ("author", "subreddit") if rng.random() < 0.05}
        )
    return rng.with_repeats(feed)


def _generate_lines(rng, feed):
    lines = [
        json.dumps(observation, default=str, ensure_ascii=False)
        for observation in feed[:40]
    ]
    lines += [as_text(payload) for payload, _, _ in EDGE_CASE_PAYLOADS]
    lines += ['{"id":"x","author":"ann"}', '{"id":"x","subreddit":[]}']
    lines += ['{"id":\r\n"x","author":{}}']
    file_names = ["feed-1.jsonl", "007", "a/b c%20=.jsonl", "_hidden", ""]
    return [
        (key, rng.choice(file_names), line)
        for key, line in enumerate(rng.with_repeats(lines))
    ]


def _generate_topic_records(rng):
    topic_records = []
    edge_cases = [payload for payload, _, _ in EDGE_CASE_PAYLOADS]
    for topic, partition, offset, record_count in PARTITION_SPECS:
        for i in range(record_count):
            payload = edge_cases[i // 3 % len(edge_cases)] if i % 3 == 2 else rng.post()
            sent_at = rng.time()
            if topic_records and i % 9 == 1:
                retried = rng.choice(topic_records)
                payload, sent_at = retried["msg_value"], retried["msg_timestamp"]
            topic_records.append(record(offset, payload, partition, topic, sent_at))
            offset += 10**15 if (partition, i) == (1, 100) else rng.choice(OFFSET_STEPS)
    rng.shuffle(topic_records)
    return topic_records


def _generate_acks(rng, topic_records):
    acks = []
    for message in rng.choices(topic_records, k=400):
        offset = rng.choice(
            [None, *(message["msg_offset"] + delta for delta in (-1, 0, 1, 2, 16))]
        )
        partition = None if rng.random() < 0.1 else message["msg_partition"]
        error = rng.choice([None, None, None, "timed_out", "Timed_out", ""])
        post_id = rng.skewed([*IDS, "unseen"])
        acks.append((post_id, message["topic"], partition, offset, error, rng.time()))
    return rng.with_repeats(acks)


def _generate_batches(rng, topic_records):
    batches = [(1, "main", "posts", 1, 10**14, 2**62, at(days=20), "failed")]
    for message in rng.choices(topic_records, k=300):
        start = message["msg_offset"] + rng.choice([0, 0, -1, -20, 1])
        end = start + rng.choice([1, 1, 2, 0, -3, 16, 33, 400, 80_000])
        batch_id = rng.randrange(65_500, 65_580)
        consumer = rng.skewed(["main", "main", "standby", "variant"])
        outcome = rng.choice(["written", "failed", "failed", "aborted", None])
        offset_range = (message["topic"], message["msg_partition"], start, end)
        batches.append((batch_id, consumer, *offset_range, rng.time(), outcome))
    return rng.with_repeats(batches)


def _documents(rng):
    documents = [{"processing_time": at()}, {}]
    # Add a burst of posts in one channel, long after the earliest posts.
    for i in range(12):
        documents.append(
            rng.post() | {"id": f"b{i}", "subreddit": "art", "time_stamp": at()}
        )
    for _ in range(600):
        timestamp_fields = rng.sample(
            ["processing_time", "time_stamp"], rng.choice([0, 1, 1, 1, 1, 1, 2])
        )
        id_override = {"id": None} if rng.random() < 0.05 else {}
        documents.append(
            rng.post() | id_override | {name: rng.time() for name in timestamp_fields}
        )
    all_documents = rng.with_repeats(documents)
    return [
        {"object_id": f"{rng.getrandbits(96):024x}", **document}
        for document in all_documents
    ]


def _generate_notices(rng):
    return [
        (
            key,
            rng.choice([None, "unseen", *IDS[1:30]]),
            rng.choice([None, None, None, "ann", "", "nobody"]),
            rng.choice(["spam", "spam", "account_closed", None]),
            rng.time(),
        )
        for key in range(40)
    ]
