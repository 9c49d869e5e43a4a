"""DataFrame operators over keyed quarter-hour series."""
