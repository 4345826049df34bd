SELECT player, team, position, adp FROM typed_adp WHERE date = (SELECT max(date) FROM typed_adp)
