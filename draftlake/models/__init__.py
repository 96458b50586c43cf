"""Win prediction models and their Spark training jobs. Only model-sized data reaches the driver."""
