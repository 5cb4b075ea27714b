"""Analytics marts: reliability, demand, crowding, revenue, performance and recommendations."""
