SELECT batter, bowler, runs FROM balls
