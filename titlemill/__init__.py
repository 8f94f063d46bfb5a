"""Titlemill: load a catalogue of titles into keyed tables on Spark and analyze what drives popularity."""
