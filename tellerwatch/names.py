"""Constants shared by the payment platform's producers, consumers and dashboards."""

# Kafka topics and the suffixes of their retry and dead-letter topics.
TRANSACTION_TOPIC = "bank.transactions.v1"
ALERT_TOPIC = "bank.fraud-alerts.v1"
NOTIFICATION_TOPIC = "bank.notifications.v1"
RETRY_SUFFIX = ".retry"
DEAD_LETTER_SUFFIX = ".dlq"

# Partition count for each declared topic.
TOPIC_PARTITIONS = {
    TRANSACTION_TOPIC: 6,
    ALERT_TOPIC: 3,
    NOTIFICATION_TOPIC: 3,
    TRANSACTION_TOPIC + RETRY_SUFFIX: 3,
    TRANSACTION_TOPIC + DEAD_LETTER_SUFFIX: 3,
    ALERT_TOPIC + RETRY_SUFFIX: 3,
    ALERT_TOPIC + DEAD_LETTER_SUFFIX: 3,
}

# Services. A service's name is also its consumer group and its `job` label in metrics.
PRODUCER = "txn-producer"
DETECTOR = "fraud-detector"
NOTIFIER = "notifier"
SERVICES = (PRODUCER, DETECTOR, NOTIFIER)
REPLAY_GROUP = "dlq-replay"

# Allowed values for enum fields.
TRANSACTION_TYPES = ("DEBIT", "CREDIT", "TRANSFER")
PAYMENT_CHANNELS = ("ATM", "POS", "ONLINE", "BRANCH")
SEVERITIES = ("LOW", "MEDIUM", "HIGH")
NOTIFICATION_CHANNELS = ("SMS", "EMAIL", "PUSH")
ACCOUNT_STATUSES = ("ACTIVE", "FROZEN", "CLOSED")

# Columns that identify a record within its topic. Sorting by them in ascending order gives arrival order.
POSITION_COLUMNS = ("partition_no", "offset_no")
