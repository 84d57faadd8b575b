"""Run the producer and consumer in one application, connected only through their topic."""

from dataclasses import replace

from pyspark.sql import SparkSession

from postflow.settings import ConsumerSettings, ProducerSettings
from postflow.sources.topics import FolderTopics
from postflow.streaming.consumer import Consumer
from postflow.streaming.producer import Producer
from postflow.streaming.runner import await_any_termination


def relay(
    spark: SparkSession, sending: ProducerSettings, storing: ConsumerSettings
) -> Consumer:
    """Run both stages, and return the consumer so that its collection can be read.

    The producer's broker, topic and ``follow`` settings apply to both. Each stage has its own
    checkpoint subdirectory. If either query terminates or fails, both are stopped.
    """
    producer = Producer(
        spark, replace(sending, checkpoint=f"{sending.checkpoint}/producer")
    )
    shared_settings = {
        "broker": sending.broker,
        "topic": sending.topic,
        "follow": sending.follow,
    }
    storing = replace(
        storing, checkpoint=f"{storing.checkpoint}/consumer", **shared_settings
    )
    consumer = Consumer(spark, storing)
    if isinstance(producer.topics, FolderTopics):
        producer.topics.folder.create()

    if sending.follow:
        with producer.job().started() as producer_query, consumer.job().started() as consumer_query:
            await_any_termination(producer_query, consumer_query)
    else:
        producer.run()
        consumer.run()
    return consumer
