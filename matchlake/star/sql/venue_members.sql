SELECT venue_name, city FROM venue_members
