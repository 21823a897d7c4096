"""Writers: JSON batch sender and its transports."""
