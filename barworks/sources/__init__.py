"""Readers for the delivery channels and the bar files the studies exchange."""
