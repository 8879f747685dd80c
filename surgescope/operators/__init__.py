"""DataFrame operators: binding, window counts, the detector scan, outputs,
reports, summaries, validation and feed resolution."""
