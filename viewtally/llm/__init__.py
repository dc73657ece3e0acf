"""Preparing text corpora for language models: language, duplicates, leaks,
personal data, licences, tokens and archives, each as a Spark job."""
