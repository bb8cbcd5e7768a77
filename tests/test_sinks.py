"""Report and snapshot sinks: line order, format and replacement."""

import glob
import os


def read_lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines(keepends=True))
    return out


def test_kafka_options_from_configuration():
    from wordtide.sources.topic import TopicConfig

    # Made-up broker address and credentials, for the test only.
    cfg = TopicConfig(topic="t", bootstrap_servers="broker:9096", username="user-x", password="pw-x")
    opts = cfg.kafka_options()
    assert opts["kafka.bootstrap.servers"] == "broker:9096"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "SCRAM-SHA-512"
    assert 'username="user-x"' in opts["kafka.sasl.jaas.config"] and "ScramLoginModule" in opts["kafka.sasl.jaas.config"]
    plain = TopicConfig(topic="t", bootstrap_servers="broker:9092").kafka_options()
    assert "kafka.security.protocol" not in plain
