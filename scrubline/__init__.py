"""Spark-native cleaning and analysis of hand-entered student and placement records."""
