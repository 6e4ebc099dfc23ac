"""The event feature table used to train the anomaly detector."""
