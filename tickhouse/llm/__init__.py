"""Preparing text for language-model training: chat formatting, deduplication,
quality rules and classifiers, token counts, URL lists, secret scans, source
mixing and benchmark decontamination, each as DataFrame in, DataFrame out."""
