"""Stream jobs over the review topic and the sinks that keep their results readable."""
