"""Player event analytics: startup funnel, playback quality, watch coverage and visitor journeys."""
