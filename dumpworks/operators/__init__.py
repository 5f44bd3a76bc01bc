"""DataFrame -> DataFrame operators. They never collect data to the driver."""
