"""Hold fulfilment: queues, pull lists, transfers and substitute records."""
