"""Jobs for works and artists: fact sheets, itineraries and catalogue maintenance."""
