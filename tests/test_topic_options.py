"""Broker options are passed through and secrets stay out of logs.

The credentials below are made up for the test.
"""

from __future__ import annotations

from quotelake.sources.topic import BrokerOptions, scram_jaas_config


def test_options_and_masking():
    jaas = scram_jaas_config("user", "not-a-real-password")
    broker = BrokerOptions("broker:9092", "SASL_SSL", "SCRAM-SHA-256",
                           {"kafka.sasl.jaas.config": jaas})
    opts = broker.as_spark_options()
    assert opts == {"kafka.bootstrap.servers": "broker:9092",
                    "kafka.security.protocol": "SASL_SSL",
                    "kafka.sasl.mechanism": "SCRAM-SHA-256",
                    "kafka.sasl.jaas.config": jaas}
    assert "not-a-real-password" not in repr(broker)
    assert 'password="not-a-real-password"' in jaas
