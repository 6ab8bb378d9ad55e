SELECT action_id, actions.user_id, names.user_id IS NOT NULL AS known_user, user_name,
       action_type, action_date, video_id
FROM actions
LEFT JOIN (SELECT user_id, min(user_name) AS user_name FROM viewers GROUP BY user_id) names
  ON names.user_id = actions.user_id
