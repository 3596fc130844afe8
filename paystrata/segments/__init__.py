"""Behavioural segmentation: model features, training, scoring, labels and profiles."""
